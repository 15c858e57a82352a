"""Entry point for ``python -m learnlake`` and ``spark-submit``."""

import sys

from learnlake.cli import main

sys.exit(main())
