"""Entry point for ``python -m keeperbook``; can also be passed to ``spark-submit``."""

from keeperbook.cli import main

if __name__ == "__main__":
    main()
