"""CLI entry point for ``python -m tastetrail`` and ``spark-submit``."""

from tastetrail.cli import main

if __name__ == "__main__":
    main()
