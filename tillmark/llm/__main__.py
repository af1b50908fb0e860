"""Run a corpus job from the command line."""

from tillmark.cli import main
from tillmark.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
