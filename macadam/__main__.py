"""CLI entry point. Run with ``python -m macadam`` or pass this file to ``spark-submit``."""

from macadam.cli import main

if __name__ == "__main__":
    main()
