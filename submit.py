"""CLI entry point for running ``spark-submit`` from a source checkout."""

import sys

from tillwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
