"""Entry point for ``python -m signalyard.llm``."""

from signalyard.cli import main
from signalyard.llm import commands

if __name__ == "__main__":
    main(modules=[commands])
