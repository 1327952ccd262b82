"""Entry point for the corpus jobs: `python -m tarnhouse.llm JOB SOURCE_DIR --output FOLDER`."""

from tarnhouse.cli import main
from tarnhouse.jobs import discover_jobs
from tarnhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
