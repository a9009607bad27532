"""CLI entry point for corpus jobs: `python -m starloom.llm JOB DATA_DIR`."""

from starloom.catalog import jobs_of
from starloom.cli import main

main(jobs=jobs_of("llm"))
