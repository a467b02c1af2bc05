"""Reference SQL definitions of the jobs, written for DuckDB over the input tables.

A job's query is ``sql/<job>.sql`` in its package. It favours clarity over scalability, and the
tests compare the job's output against it. A ``$name`` placeholder expands to the shared SQL
fragment in ``operators/sql/<name>.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def get_sql_definition(job: Callable) -> str | None:
    """Return a job's reference SQL for its default parameters, or None if it has no SQL form."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return _render_sql_template(sql_file) if sql_file.is_file() else None


def _render_sql_template(sql_file: Traversable) -> str:
    template = Template(sql_file.read_text(encoding="utf-8").strip())
    shared_dir = files("pleamar.operators") / "sql"
    fragments = {
        name: _render_sql_template(shared_dir / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
