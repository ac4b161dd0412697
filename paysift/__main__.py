"""CLI entry point for ``python -m paysift`` and ``spark-submit``."""

from paysift.cli import main

if __name__ == "__main__":
    main()
