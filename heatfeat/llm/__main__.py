"""CLI entry point for the corpus jobs: ``python -m heatfeat.llm JOB DATA_DIR [options]``."""

from heatfeat.cli import discover_jobs, main
from heatfeat.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
