"""CLI entry point. Run ``python -m lanegauge`` or pass this file to spark-submit."""

import sys

from lanegauge.cli import main

sys.exit(main())
