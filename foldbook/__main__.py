"""Entry point for ``python -m foldbook``. This file can also be passed to ``spark-submit``."""

from foldbook.cli import main

if __name__ == "__main__":
    main()
