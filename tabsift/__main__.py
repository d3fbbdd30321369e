"""Entry point for ``python -m tabsift``."""

from tabsift.cli import main

main()
