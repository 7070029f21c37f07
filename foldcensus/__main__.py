"""Entry point for ``python -m foldcensus`` and ``spark-submit``."""

import sys

from foldcensus.cli import main

if __name__ == "__main__":
    sys.exit(main())
