"""CLI entry point: ``python -m swipelake`` or ``spark-submit swipelake/__main__.py``."""

from swipelake.cli import main

main()
