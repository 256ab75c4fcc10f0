"""Command-line interface for the corpus jobs: ``python -m shopgraph.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shopgraph.llm import queries
from shopgraph.session import build_session

JOBS = (
    queries.predict_languages,
    queries.predict_toxicity,
    queries.score_with_ngrams,
    queries.group_near_duplicates,
    queries.remove_repeated_passages,
    queries.group_similar_embeddings,
    queries.search_neighbours,
    queries.mix_to_target_weights,
    queries.encode_and_decode,
    queries.pack_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shopgraph.llm", description="Prepare a corpus as training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder with documents, embeddings and labels as Parquet",
        )
        subparser.add_argument("output", help="a new Parquet folder for the result")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if parameter.default is None else type(parameter.default)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    job(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
