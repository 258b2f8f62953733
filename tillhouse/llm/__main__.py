"""Entry point for ``python -m tillhouse.llm`` and ``spark-submit``."""

from tillhouse.llm.cli import main

main()
