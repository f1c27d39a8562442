"""CLI entry point for `python -m stockwright` and `spark-submit`."""

from stockwright.cli import main

if __name__ == "__main__":
    main()
