"""Command-line entry point for the corpus jobs: ``python -m tabsift.llm --help``."""

from tabsift.cli import main
from tabsift.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
