"""CLI entry point for ``python -m pullscribe`` and spark-submit."""

import sys

from pullscribe.cli import main

if __name__ == "__main__":
    sys.exit(main())
