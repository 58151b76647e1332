"""CLI entry point for ``python -m wealthloom`` and ``spark-submit``."""

from wealthloom.cli import main

if __name__ == "__main__":
    main()
