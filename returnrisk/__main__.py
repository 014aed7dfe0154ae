"""Run with ``python -m returnrisk`` or pass this file to ``spark-submit``."""

import sys

from returnrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
