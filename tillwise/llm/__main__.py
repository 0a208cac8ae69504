"""Command-line interface for the corpus jobs: ``python -m tillwise.llm JOB SOURCE [options]``."""

import sys

from tillwise.cli import main
from tillwise.llm import jobs

if __name__ == "__main__":
    sys.exit(
        main(
            modules=[jobs], about="Preparing text for language-model training on Spark."
        )
    )
