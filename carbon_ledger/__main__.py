"""CLI entry point for `python -m carbon_ledger` and `spark-submit`."""

import sys

from carbon_ledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
