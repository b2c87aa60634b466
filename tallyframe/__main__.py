"""CLI entry point for ``python -m tallyframe`` and ``spark-submit``."""

import sys

from tallyframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
