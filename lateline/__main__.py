"""Entry point for `python -m lateline` and for `spark-submit`."""

from lateline.cli import main

if __name__ == "__main__":
    main()
