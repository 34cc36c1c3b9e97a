"""CLI entry point for ``python -m halfwave`` and ``spark-submit``."""

from halfwave.cli import main

if __name__ == "__main__":
    main()
