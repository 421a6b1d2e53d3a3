"""Entry point for ``python -m axlecast`` and ``spark-submit``."""

from axlecast.cli import main

if __name__ == "__main__":
    main()
