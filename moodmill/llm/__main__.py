"""CLI entry point for the corpus jobs: `python -m moodmill.llm list` or `python -m moodmill.llm run JOB`."""

import sys

from moodmill import llm
from moodmill.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=[llm]))
