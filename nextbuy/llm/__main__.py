"""Run one corpus operator on a folder of tables, from a shell or `spark-submit`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from nextbuy.llm.queries import NAMED_QUERIES
from nextbuy.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and write the query result as Parquet."""
    parser = ArgumentParser(prog="nextbuy.llm", description=__doc__)
    parser.add_argument("name", choices=list(NAMED_QUERIES))
    parser.add_argument(
        "data", help="folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    args = parser.parse_args(argv)
    NAMED_QUERIES[args.name](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
