"""Entry point for `python -m tonescale` and for `spark-submit`."""

from tonescale.cli import main

if __name__ == "__main__":
    main()
