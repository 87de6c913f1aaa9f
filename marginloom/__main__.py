"""Entry point for ``python -m marginloom`` and ``spark-submit``."""

from marginloom.cli import main

if __name__ == "__main__":
    main()
