"""CLI entry point for `python -m nextbuy` and `spark-submit nextbuy/__main__.py`."""

from nextbuy.cli import main

if __name__ == "__main__":
    main()
