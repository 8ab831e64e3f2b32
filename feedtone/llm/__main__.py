"""Entry point for running the corpus commands with ``python -m feedtone.llm``."""

from feedtone.llm.cli import main

if __name__ == "__main__":
    main()
