"""Entry point for ``python -m launchcurve.llm`` and for spark-submit."""

import sys

from launchcurve.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
