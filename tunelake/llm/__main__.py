"""Run one corpus job: `python -m tunelake.llm JOB --corpus FOLDER [--save FOLDER]`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunelake.explore.preview import show_rows
from tunelake.llm import queries
from tunelake.session import create_session

JOBS = (
    queries.token_files,
    queries.jaccard_join,
    queries.domain_mix,
    queries.line_dedup,
    queries.ngram_scores,
    queries.fingerprints,
    queries.benchmark_contamination,
    queries.repeat_removal,
    queries.url_filter,
    queries.language_id,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print its first rows, or save the full result as Parquet."""
    parser = ArgumentParser(
        prog="tunelake.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder of the Parquet tables"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new folder"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result = options.job(
        spark or create_session(f"tunelake {options.name}"), options.corpus
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        show_rows(result)


if __name__ == "__main__":
    main()
