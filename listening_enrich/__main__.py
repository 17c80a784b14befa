"""Command-line entry point: ``python -m listening_enrich --help``."""

import sys

from listening_enrich.cli import main

sys.exit(main())
