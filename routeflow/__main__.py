"""CLI entry point for ``python -m routeflow`` and ``spark-submit``."""

from routeflow.cli import main

if __name__ == "__main__":
    main()
