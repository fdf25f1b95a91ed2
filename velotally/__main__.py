"""CLI entry point for ``python -m velotally`` and ``spark-submit``."""

import sys

from velotally.cli import main

sys.exit(main())
