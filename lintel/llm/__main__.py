"""Entry point for ``python -m lintel.llm JOB --input FOLDER --output FOLDER``."""

import sys

from lintel.cli import main
from lintel.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
