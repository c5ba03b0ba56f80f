"""``python -m tallyworks.llm run NAME``: the command line, for the corpus queries."""

from tallyworks import cli
from tallyworks.llm import queries
from tallyworks.registry import get_module_queries

if __name__ == "__main__":
    cli.main(queries=get_module_queries(queries))
