"""Entry point for ``python -m barloom`` and ``spark-submit``."""

from barloom.cli import main

raise SystemExit(main())
