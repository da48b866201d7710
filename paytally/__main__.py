"""CLI entry point. Run with `python -m paytally`, or pass this file to `spark-submit`."""

import sys

from paytally.cli import main

if __name__ == "__main__":
    sys.exit(main())
