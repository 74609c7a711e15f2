"""Entry point for ``python -m patronlens`` and ``spark-submit``."""

import sys

from patronlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
