"""Entry point for ``python -m corpledger`` and ``spark-submit``."""

import sys

from corpledger.cli import main

sys.exit(main())
