"""Entry point for ``python -m dustline JOB ...`` and ``spark-submit``."""

from dustline.cli import main

main()
