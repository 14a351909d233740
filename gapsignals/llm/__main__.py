"""CLI for the corpus queries: `python -m gapsignals.llm NAME --data … --output …`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gapsignals.llm import queries
from gapsignals.session import get_or_create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.fertility_quality,
        queries.interpolated_lm_scores,
        queries.ppm_languages,
        queries.poisson_mix,
        queries.exact_copies,
        queries.simhash_groups,
        queries.bpe_round_trip,
        queries.license_notices,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query over the documents of a data folder, and write its rows as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m gapsignals.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    args = parser.parse_args(arguments)
    QUERIES[args.name](get_or_create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
