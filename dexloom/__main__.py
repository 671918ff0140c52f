"""Entry point for `python -m dexloom` and for `spark-submit`."""

from dexloom.cli import main

if __name__ == "__main__":
    main()
