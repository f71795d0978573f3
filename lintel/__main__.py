"""Entry point for ``python -m lintel`` and ``spark-submit``."""

import sys

from lintel.cli import main

sys.exit(main())
