"""Entry point for ``python -m pleamar`` and ``spark-submit``."""

import sys

from pleamar.cli import main

sys.exit(main())
