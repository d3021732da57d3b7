"""Entry point for ``python -m staycast`` and ``spark-submit``."""

import sys

from staycast.cli import main

sys.exit(main())
