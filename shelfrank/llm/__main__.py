"""Run a corpus query from the command line: ``python -m shelfrank.llm QUERY --data-dir ...``."""

from shelfrank import cli
from shelfrank.jobs import discover_jobs
from shelfrank.llm import queries

if __name__ == "__main__":
    cli.main(jobs=discover_jobs(queries))
