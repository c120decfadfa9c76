"""CLI entry point for the corpus jobs: ``python -m roofatlas.llm JOB SOURCE [options]``."""

from roofatlas.cli import main
from roofatlas.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
