"""CLI entry point: run ``python -m topicshelf`` or pass this file to spark-submit."""

import sys

from topicshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
