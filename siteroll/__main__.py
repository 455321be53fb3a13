"""Entry point for ``python -m siteroll`` and ``spark-submit``."""

from siteroll.cli import main

if __name__ == "__main__":
    main()
