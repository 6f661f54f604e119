"""Entry point for ``python -m reelstat`` and ``spark-submit``."""

import sys

from reelstat.cli import main

if __name__ == "__main__":
    sys.exit(main())
