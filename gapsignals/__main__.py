"""CLI entry point for `python -m gapsignals` and spark-submit."""

from gapsignals.cli import main

if __name__ == "__main__":
    main()
