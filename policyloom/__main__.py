"""CLI entry point for `python -m policyloom` and spark-submit."""

from policyloom.cli import main

main()
