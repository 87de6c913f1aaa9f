"""Entry point for ``python -m marginloom.llm``: runs the library's CLI with the corpus queries."""

from marginloom.catalog import discover_queries
from marginloom.cli import main
from marginloom.llm import queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
