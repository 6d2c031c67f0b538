"""Entry point for ``python -m docketry`` and ``spark-submit``."""

from docketry.cli import main

if __name__ == "__main__":
    main()
