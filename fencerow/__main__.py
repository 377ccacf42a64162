"""Entry point for ``python -m fencerow`` and ``spark-submit``."""

from fencerow.cli import main

if __name__ == "__main__":
    main()
