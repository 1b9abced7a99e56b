"""Entry point for ``python -m earshot`` and ``spark-submit``."""

import sys

from earshot.cli import run

if __name__ == "__main__":
    sys.exit(run())
