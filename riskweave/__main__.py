"""The entry point for ``python -m riskweave`` and for spark-submit."""

from riskweave.cli import main

main()
