"""CLI entry point for `python -m linkwright` and `spark-submit`."""

from linkwright.cli import main

if __name__ == "__main__":
    main()
