"""CLI entry point for ``python -m lossrun`` and ``spark-submit lossrun/__main__.py``."""

from lossrun.cli import main

if __name__ == "__main__":
    main()
