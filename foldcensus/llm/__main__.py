"""Run a corpus query over a folder of Parquet tables, and save its result."""

import argparse
from collections.abc import Sequence

from foldcensus.llm.queries import QUERIES
from foldcensus.session import session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and write the result as Parquet."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="foldcensus.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--save", required=True, help="a new folder for the result")
    arguments = parser.parse_args(argv)
    queries[arguments.name](session(), arguments.data).write.parquet(arguments.save)


if __name__ == "__main__":
    main()
