"""Entry point for ``python -m storepulse`` and for ``spark-submit``."""

import sys

from storepulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
