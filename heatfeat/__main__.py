"""CLI entry point for ``python -m heatfeat`` and ``spark-submit``."""

from heatfeat.cli import main

if __name__ == "__main__":
    main()
