"""CLI entry point for ``python -m feedtone`` and spark-submit."""

from feedtone.cli import main

if __name__ == "__main__":
    main()
