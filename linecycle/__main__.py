"""CLI entry point for ``python -m linecycle`` and ``spark-submit``."""

import sys

from linecycle.cli import main

sys.exit(main())
