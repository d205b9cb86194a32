"""CLI entry point for `python -m shopstrata` and spark-submit."""

from shopstrata.cli import main

main()
