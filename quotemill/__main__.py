"""CLI entry point for ``python -m quotemill`` and ``spark-submit``."""

import sys

from quotemill.cli import main

sys.exit(main())
