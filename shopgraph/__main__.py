"""Command-line entry point. Run with ``python -m shopgraph`` or pass this file to ``spark-submit``."""

import sys

from shopgraph.cli import main

sys.exit(main())
