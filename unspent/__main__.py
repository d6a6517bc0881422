"""Entry point for `python -m unspent` and spark-submit."""

import sys

from unspent.cli import main

if __name__ == "__main__":
    sys.exit(main())
