"""Entry point for ``python -m tripmetrics`` and ``spark-submit``."""

from tripmetrics.cli import main

if __name__ == "__main__":
    main()
