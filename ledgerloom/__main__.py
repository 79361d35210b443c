"""CLI entry point: ``python -m ledgerloom --help``."""

import sys

from ledgerloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
