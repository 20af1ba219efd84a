"""Entry point for `python -m driftline` and `spark-submit`."""

import sys

from driftline.cli import main

if __name__ == "__main__":
    sys.exit(main())
