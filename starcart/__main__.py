"""CLI entry point for `python -m starcart` and `spark-submit`."""

import sys

from starcart.cli import main

if __name__ == "__main__":
    sys.exit(main())
