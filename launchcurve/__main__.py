"""Entry point for ``python -m launchcurve`` and for spark-submit."""

import sys

from launchcurve.cli import main

if __name__ == "__main__":
    sys.exit(main())
