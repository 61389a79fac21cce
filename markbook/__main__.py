"""CLI entry point for ``python -m markbook`` and ``spark-submit``."""

from markbook.cli import main

if __name__ == "__main__":
    main()
