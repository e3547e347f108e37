"""Entry point for `python -m tillscope` and `spark-submit tillscope/__main__.py`."""

from tillscope.cli import main

raise SystemExit(main())
