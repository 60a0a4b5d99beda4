"""Apply one training-data operator to a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from threadlens.llm import queries
from threadlens.session import build_session

_JOBS = {
    "extract": queries.page_texts,
    "quality": queries.document_quality,
    "language": queries.document_languages,
    "toxicity": queries.document_toxicity,
    "duplicates": queries.document_duplicates,
    "vector-duplicates": queries.embedding_duplicates,
    "neighbours": queries.embedding_neighbours,
    "chat": queries.dialogue_perspectives,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
    "repeats": queries.texts_without_repeats,
    "spellings": queries.spelling_variants,
    "manifest": queries.document_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Its output folder must not exist yet."""
    parser = argparse.ArgumentParser(
        prog="python -m threadlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
        subparser.add_argument(
            "data_dir", help="the folder that holds the job's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    _JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
