"""CLI entry point for ``python -m voltrail`` and ``spark-submit``."""

import sys

from voltrail.cli import main

sys.exit(main())
