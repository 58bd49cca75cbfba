"""CLI entry point for ``python -m cityflow`` and ``spark-submit``."""

import sys

from cityflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
