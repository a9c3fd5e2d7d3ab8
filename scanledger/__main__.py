"""Entry point for ``python -m scanledger`` and spark-submit."""

from scanledger.cli import main

main()
