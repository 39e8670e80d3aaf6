"""CLI entry point: run ``python -m stepwell``, or pass this file to ``spark-submit``."""

from stepwell.cli import main

raise SystemExit(main())
