"""Entry point for ``python -m keeperbook.llm``; can also be passed to ``spark-submit``."""

from keeperbook.llm.cli import main

if __name__ == "__main__":
    main()
