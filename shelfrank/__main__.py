"""Run a job with ``python -m shelfrank`` or by passing this file to ``spark-submit``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
