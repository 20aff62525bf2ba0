"""Run a corpus query on a dataset: ``python -m fundflow.llm NAME --data-dir DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from fundflow.llm import queries
from fundflow.session import build_session

COMMANDS = [
    queries.language_model_scores,
    queries.license_matches,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.page_main_texts,
    queries.url_verdicts,
    queries.embedding_neighbours,
    queries.near_duplicate_classes,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m fundflow.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the dataset's Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        build_session(options.query.__name__), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
