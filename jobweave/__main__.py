"""Entry point for `python -m jobweave` and for spark-submit."""

from jobweave.cli import main

if __name__ == "__main__":
    main()
