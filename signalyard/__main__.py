"""Entry point for ``python -m signalyard``; can also be passed to ``spark-submit``."""

from signalyard.cli import main

if __name__ == "__main__":
    main()
