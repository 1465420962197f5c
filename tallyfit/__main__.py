"""Entry point for ``python -m tallyfit`` and ``spark-submit``."""

from tallyfit.cli import main

if __name__ == "__main__":
    main()
