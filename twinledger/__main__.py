"""Entry point for `python -m twinledger` and for spark-submit."""

import sys

from twinledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
