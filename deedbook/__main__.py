"""Entry point for ``python -m deedbook`` and for ``spark-submit``."""

from deedbook.cli import main

if __name__ == "__main__":
    main()
