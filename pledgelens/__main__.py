"""Entry point for ``python -m pledgelens``."""

import sys

from pledgelens.cli import main

sys.exit(main())
