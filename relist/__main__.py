"""Entry point for `python -m relist` and for spark-submit."""

import sys

from relist.cli import main

if __name__ == "__main__":
    sys.exit(main())
