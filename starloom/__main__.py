"""CLI entry point for `python -m starloom` and spark-submit."""

from starloom.cli import main

main()
