"""The command line: one subcommand per job. Roots are paths or file system URIs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tunelake import commands
from tunelake.plans.compaction import TARGET_FILE_BYTES
from tunelake.plans.upserts import USER_BUCKETS
from tunelake.session import create_session
from tunelake.sources.feeds import CATALOG_PATTERN, LOG_PATTERN


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.run(spark or create_session(f"tunelake {options.command}"), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tunelake", description="Build and query the listening lake."
    )
    subcommands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser):
        name = run.__name__.replace("_", "-")
        command = subcommands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    feeds = _build_feed_parser()
    lake = _build_lake_parser()
    result = _build_output_parser()

    add(commands.refresh, feeds, lake).add_argument(
        "--run-id", help="names this input; a restart with it skips the finished tables"
    )
    add(commands.load_catalog, feeds, lake)
    add(commands.load_log, feeds, lake)
    add(commands.add_log, _build_incremental_parser("log"), lake)
    add(commands.add_catalog, _build_incremental_parser("catalog"), lake)
    add(commands.upsert_songs, _build_incremental_parser("catalog"), lake)
    add(commands.upsert_users, _build_incremental_parser("log"), lake).add_argument(
        "--buckets", type=int, default=USER_BUCKETS, help="the folders of a new table"
    )
    add(commands.mart, lake)
    add(commands.erase_dormant, feeds, lake).add_argument(
        "--cutoff",
        required=True,
        help="the UTC date since which a user must have been seen",
    )
    add(commands.compact, lake).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add(commands.validate, feeds, lake)
    add(commands.check, lake, result)

    for run in (commands.preview, commands.schema, commands.profile):
        add(run, feeds, result).add_argument("feed", choices=("catalog", "log"))
    sql = add(
        commands.sql,
        _build_feed_parser(required=False),
        _build_lake_parser(required=False),
        result,
    )
    sql.add_argument("statement")

    report = add(commands.report, feeds, result)
    report.add_argument(
        "name", choices=commands.REPORTS, metavar="name", help="%(choices)s"
    )
    report.add_argument("--cutoff", help="the UTC date before which a model learns")

    stream = add(commands.stream, lake)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("--log-folder", required=True, help="where log files arrive")
    stream.add_argument(
        "--catalog-folder", help="where catalog files arrive, for 'matches'"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="where the job keeps its progress"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def _build_feed_parser(
    required: bool = True, delivered: str | None = None
) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--input", required=required, help="the root of the JSON feeds"
    )
    for feed, whole in (("catalog", CATALOG_PATTERN), ("log", LOG_PATTERN)):
        if feed == delivered:
            options.add_argument(
                f"--{feed}-pattern", required=True, help="the delivery's files"
            )
        else:
            options.add_argument(f"--{feed}-pattern", default=whole, help="%(default)s")
    options.add_argument("--strict", action="store_true", help="fail on a faulty line")
    options.add_argument(
        "--recursive", action="store_true", help="also read deeper folders"
    )
    return options


def _build_lake_parser(required: bool = True) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--lake", required=required, help="the root of the Parquet tables"
    )
    options.add_argument(
        "--songs-by-year",
        action="store_true",
        help="the songs table has no folders per artist",
    )
    return options


def _build_incremental_parser(feed: str) -> ArgumentParser:
    """A delivery has no default pattern, since adding the whole feed would double the lake."""
    options = _build_feed_parser(delivered=feed)
    options.add_argument(
        "--delivery-id", required=True, help="a delivery is applied once per id"
    )
    return options


def _build_output_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--rows", type=int, default=20, help="how many rows to print")
    options.add_argument(
        "--save", help="write the whole result to this new folder instead"
    )
    return options
