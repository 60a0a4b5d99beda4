"""Entry point for ``python -m threadlens`` and ``spark-submit``."""

from threadlens.cli import main

if __name__ == "__main__":
    main()
