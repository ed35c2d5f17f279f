"""Entry point for ``python -m touchline`` and ``spark-submit``."""

import sys

from touchline.cli import main

if __name__ == "__main__":
    sys.exit(main())
