"""CLI entry point for ``python -m vitalsheets`` and ``spark-submit``."""

from vitalsheets.cli import main

if __name__ == "__main__":
    main()
