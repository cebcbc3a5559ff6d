"""Entry point for ``python -m comptoir`` and for ``spark-submit``."""

import sys

from comptoir.cli import main

sys.exit(main())
