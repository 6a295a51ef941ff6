"""Command-line interface for the corpus queries: `python -m skyledger.llm NAME DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from skyledger import catalog
from skyledger.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query over a data folder, and show or save its result."""
    parser = argparse.ArgumentParser(
        "skyledger.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in catalog.queries("llm").items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("--save", help="a new folder for the result, as Parquet")
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", help="a new folder for the files that it writes"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    result = query(get_session(f"skyledger {query.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
