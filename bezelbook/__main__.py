"""CLI entry point for `python -m bezelbook` and `spark-submit`."""

from bezelbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
