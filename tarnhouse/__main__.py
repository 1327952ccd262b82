"""Entry point for `python -m tarnhouse` and the application script for spark-submit."""

from tarnhouse.cli import main

if __name__ == "__main__":
    main()
