"""CLI entry point for ``python -m linkscore`` and ``spark-submit``."""

import sys

from linkscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
