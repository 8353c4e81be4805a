"""Entry point for `python -m buildtally` and `spark-submit`."""

import sys

from buildtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
