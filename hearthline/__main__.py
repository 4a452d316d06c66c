"""CLI entry point. Run ``python -m hearthline``, or pass this file to ``spark-submit``."""

import sys

from hearthline.cli import main

if __name__ == "__main__":
    sys.exit(main())
