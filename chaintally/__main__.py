"""Entry point for ``python -m chaintally`` and ``spark-submit``."""

import sys

from chaintally.cli import main

sys.exit(main())
