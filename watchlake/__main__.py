"""Entry point for ``python -m watchlake``."""

import sys

from watchlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
