"""Entry point for `python -m firmbook`."""

import sys

from firmbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
