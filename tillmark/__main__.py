"""Run a job with `python -m tillmark`, or by passing this file to spark-submit."""

from tillmark.cli import main

if __name__ == "__main__":
    main()
