"""CLI entry point for `python -m wattloom` and spark-submit."""

from wattloom.cli import main

main()
