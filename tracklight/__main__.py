"""Entry point for ``python -m tracklight`` and ``spark-submit``."""

from tracklight.cli import main

main()
