"""Command-line interface for ingesting events, querying a store, and running streaming jobs and named queries."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.cli.arguments import build_parser
from riskloom.cli.commands import CommandError
from riskloom.session import build_session
from riskloom.storage.runs import RunConflict


def _print_json_lines(df: DataFrame) -> None:
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result as JSON Lines, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (CommandError, RunConflict) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        _print_json_lines(result)
    return 0
