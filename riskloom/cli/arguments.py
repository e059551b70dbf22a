"""The arguments of each command."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date

from riskloom.cli import commands
from riskloom.plans.catalog import named_queries
from riskloom.rules import DEFAULT_LIMIT, DEFAULT_PAGE_SIZE
from riskloom.streaming.job import MAX_BATCH_BYTES


def _limit(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _store(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of ingest runs")


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="date that events are aged against"
    )


def _aliases(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--aliases",
        help="folder with category and country alias tables that replace the defaults",
    )


def _run_inputs(parser: ArgumentParser) -> None:
    """What an ingest run needs. A read takes the same, to fill a store that is still empty."""
    for add_options in (_store, _as_of, _aliases):
        add_options(parser)
    parser.add_argument("--csv", help="CSV file, or folder of them")
    parser.add_argument("--json", help="JSON array file, or folder of them")
    parser.add_argument("--json-lines", help="JSON Lines file, or folder of them")
    parser.add_argument(
        "--api",
        action="append",
        default=[],
        metavar="URL",
        help="base URL of a feed; repeatable",
    )
    parser.add_argument(
        "--skip-failed-pages",
        action="store_true",
        help="read on past a page that fails",
    )
    parser.add_argument(
        "--failures-in-a-row",
        type=_limit,
        default=3,
        help="skipped pages at which a feed is given up",
    )


def _list_filters(parser: ArgumentParser) -> None:
    parser.add_argument("--country")
    parser.add_argument("--limit", type=_limit, default=DEFAULT_LIMIT)


def _stream_folders(parser: ArgumentParser) -> None:
    parser.add_argument("--inbox", required=True, help="folder that new files land in")
    parser.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    parser.add_argument(
        "--interval",
        help="keep running, like '1 minute'; without it, catch up and stop",
    )
    parser.add_argument(
        "--batch-bytes",
        type=_limit,
        default=MAX_BATCH_BYTES,
        help="most input for one batch",
    )


def _format_query_overview() -> str:
    return "\n".join(
        f"{name:32}{run.__doc__.splitlines()[0]}"
        for name, run in named_queries().items()
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. The function that carries one out is left in `run`."""
    parser = ArgumentParser(
        prog="riskloom", description="Company risk scores from adverse-event feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for add_options in option_groups:
            add_options(added)
        return added

    ingest = command(commands.ingest, _run_inputs)
    ingest.add_argument(
        "--run-id", help="name of the run; repeat it to finish a run that stopped"
    )
    ingest.add_argument("--export", help="folder for a CSV export of the scores")

    companies = command(commands.companies, _run_inputs, _list_filters)
    companies.add_argument("--risk-level")
    companies.add_argument("--minimum-score", type=float)

    command(commands.company, _run_inputs).add_argument("name")
    command(commands.events, _run_inputs, _list_filters).add_argument("--category")

    page = command(commands.page, _run_inputs)
    page.add_argument("page", type=int)
    page.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)

    command(commands.levels, _run_inputs)
    command(commands.reset, _store)
    command(commands.withdraw, _store).add_argument("source")

    audit = command(commands.audit, _store, _aliases)
    audit.add_argument("--csv", required=True, help="CSV file, or folder of them")
    audit.add_argument(
        "--tolerated-rejects",
        type=float,
        default=0.5,
        help="share of a file that may be invalid",
    )

    score = command(commands.score, _as_of)
    score.add_argument("records", help="Parquet file or folder")
    score.add_argument("--export", required=True, help="folder for the CSV export")

    command(commands.watch, _stream_folders, _aliases)
    command(commands.stream, _stream_folders, _aliases, _as_of).add_argument(
        "job", choices=commands.STREAMING_JOBS
    )

    query = command(commands.query, _as_of)
    query.epilog = _format_query_overview()
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those listed below",
    )
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument("--output", help="folder for the files that the query writes")
    query.add_argument(
        "--save",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    return parser
