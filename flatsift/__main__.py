"""Entry point for `python -m flatsift` and for spark-submit."""

from flatsift.cli import main

if __name__ == "__main__":
    main()
