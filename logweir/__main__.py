"""CLI entry point for `python -m logweir` and spark-submit."""

import sys

from logweir.cli import main

sys.exit(main())
