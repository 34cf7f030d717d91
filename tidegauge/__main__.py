"""Entry point for ``python -m tidegauge`` and for ``spark-submit``."""

import sys

from tidegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
