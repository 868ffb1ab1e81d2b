"""CLI entry point for `python -m quaywatch` and spark-submit."""

import sys

from quaywatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
