"""CLI entry point: ``python -m batchwright --help``."""

import sys

from batchwright.cli import main

sys.exit(main())
