"""Entry point for ``python -m tallyhouse`` and ``spark-submit``."""

import sys

from tallyhouse.cli import main

sys.exit(main())
