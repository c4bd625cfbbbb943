"""Entry point for `python -m moodmill` and `spark-submit`."""

import sys

from moodmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
