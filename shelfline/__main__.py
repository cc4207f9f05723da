"""Entry point for `python -m shelfline` and for `spark-submit`."""

from shelfline.cli import main

if __name__ == "__main__":
    main()
