"""Entry point for ``python -m raincheck`` and ``spark-submit``."""

import sys

from raincheck.cli import main

if __name__ == "__main__":
    sys.exit(main())
