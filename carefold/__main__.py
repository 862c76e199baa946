"""CLI entry point for `python -m carefold` and `spark-submit`."""

from carefold.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
