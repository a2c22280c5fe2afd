"""Entry point for ``python -m veilspan`` and ``spark-submit``."""

from veilspan.cli import main

if __name__ == "__main__":
    main()
