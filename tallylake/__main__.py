"""Entry point for ``python -m tallylake`` and ``spark-submit``."""

import sys

from tallylake.cli import main

sys.exit(main())
