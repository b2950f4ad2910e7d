"""Command-line entry point for the corpus queries: `python -m flatsift.llm`."""

from flatsift.cli import main
from flatsift.llm import queries

if __name__ == "__main__":
    main(
        available={name: getattr(queries, name) for name in queries.__all__},
        about=queries.__doc__,
    )
