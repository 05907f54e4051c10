"""CLI entry point for ``python -m docintake``."""

from docintake.cli import main

main()
