"""Run with ``python -m kerbstone``, or pass this file to ``spark-submit``."""

import sys

from kerbstone.cli import main

if __name__ == "__main__":
    sys.exit(main())
