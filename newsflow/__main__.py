"""Entry point for ``python -m newsflow`` and ``spark-submit``."""

from newsflow.cli import main

if __name__ == "__main__":
    main()
