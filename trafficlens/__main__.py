"""CLI entry point for ``python -m trafficlens`` and ``spark-submit``."""

import sys

from trafficlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
