"""Entry point for `python -m trastienda` and for spark-submit."""

import sys

from trastienda.cli import main

sys.exit(main())
