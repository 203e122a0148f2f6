"""Command-line entry point for the corpus jobs: ``python -m tallyloom.llm JOB --input DIR --output DIR``."""

from tallyloom.cli import main
from tallyloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
