"""Run a corpus query from the command line: ``python -m macroloom.llm NAME DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from macroloom.llm.queries import QUERIES
from macroloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m macroloom.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="a folder with documents, pages or embeddings as Parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
