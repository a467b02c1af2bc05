"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` (of any orderable type)
and ``text``, ignores all other columns, and treats null text as an empty string. Nothing else in
the library depends on this package.
"""

from pleamar.execution import register_module_by_value

register_module_by_value(__name__)
