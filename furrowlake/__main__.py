"""CLI entry point for ``python -m furrowlake`` and ``spark-submit``."""

import sys

from furrowlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
