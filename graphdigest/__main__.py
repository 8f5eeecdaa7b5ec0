"""CLI entry point for ``python -m graphdigest``."""

from graphdigest.cli import main

if __name__ == "__main__":
    main()
