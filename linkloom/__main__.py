"""Entry point for ``python -m linkloom`` and for ``spark-submit``."""

import sys

from linkloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
