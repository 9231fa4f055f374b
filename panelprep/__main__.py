"""CLI entry point for ``python -m panelprep`` and ``spark-submit panelprep/__main__.py``."""

from panelprep.cli import main

if __name__ == "__main__":
    main()
