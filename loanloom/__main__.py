"""Entry point for ``python -m`` and ``spark-submit``."""

from loanloom.cli import main

if __name__ == "__main__":
    main()
