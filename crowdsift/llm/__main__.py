"""Run a corpus job from the command line: ``python -m crowdsift.llm JOB DATA_DIR [options]``."""

import sys

from crowdsift.cli import main
from crowdsift.llm import jobs

if __name__ == "__main__":
    main(sys.argv[1:], jobs)
