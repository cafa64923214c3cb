"""Entry point for ``python -m joulecast`` and ``spark-submit``."""

from joulecast.cli import main

if __name__ == "__main__":
    main()
