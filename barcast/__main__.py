"""Entry point for ``python -m barcast``."""

from barcast.cli import main

main()
