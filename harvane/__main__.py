"""CLI entry point for `python -m harvane` and spark-submit."""

from harvane.cli import main

main()
