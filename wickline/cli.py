"""Command-line interface with one subcommand per job and options generated from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import (
    backtests,
    candle_tables,
    indicator_table,
    logs,
    serving,
    upkeep,
)
from wickline.queries import get_catalog
from wickline.session import build_session
from wickline.streaming import (
    alerts,
    board,
    candles,
    capture,
    catch_up,
    indicators,
    ingest,
    kafka,
    live,
    store,
    trades,
    watermarked,
)

JOBS = (
    ingest.ingest_frames,
    capture.import_capture,
    candles.stream_candles,
    store.write_store,
    store.write_history,
    catch_up.catch_up,
    live.tail_candles,
    live.maintain_charts,
    live.count_deliveries,
    board.maintain_watchlist_board,
    alerts.alert_watchers,
    indicators.stream_indicators,
    trades.track_forming_candles,
    trades.track_sliding_ticker,
    trades.track_bursts,
    trades.drop_resent_trades,
    watermarked.stream_watermarked_candles,
    candles.stream_cascaded_candles,
    kafka.land_topics,
    kafka.forward_log,
    kafka.publish_records,
    kafka.relay_log,
    logs.decode_trade_log,
    logs.decode_candle_log,
    logs.publish_candles,
    candle_tables.backfill_candles,
    candle_tables.upsert_candles,
    candle_tables.merge_trades,
    indicator_table.build_indicator_table,
    backtests.backtest_strategy,
    serving.load_samples,
    serving.import_samples,
    serving.compact_store,
    serving.answer_requests,
)
# Read-only commands.
LOOKUPS = (serving.look_up_symbol, upkeep.list_superseded, upkeep.list_consumed)

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(item) for item in text.split(",")],
}

# Help text for shared options. Job-specific options are documented in each job's docstring.
_HELP = {
    "output": "folder for the job's tables and checkpoint",
    "symbols": "symbols separated by commas",
    "intervals": "labels separated by commas",
    "every": 'keep running, with a batch this often, such as "5 seconds"',
    "max_files": "about how many files' worth of rows go into one batch",
    "max_bytes": "about how many bytes of input go into one batch",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse arguments and run the command, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    if options["command"] == "queries":
        for name, query in get_catalog().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("wickline").setLevel(logging.INFO)
        spark = build_session(options["master"])
    job = options["job"]
    result_df = job(spark, **_build_kwargs(job, options))
    if result_df is not None and options["show"]:
        result_df.show(options["show"], truncate=job not in LOOKUPS)


def _run_query(
    spark: SparkSession, name: str, data: str, output: str | None
) -> DataFrame:
    result_df = get_catalog()[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Trades to candles, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, summary: str, description: str | None = None
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=description or summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print (10)"
        )
        return subparser

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = add_command(
        "query", _run_query, "Run a ready-made query on a data folder."
    )
    query_parser.add_argument("name", choices=get_catalog(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input datasets"
    )
    query_parser.add_argument("--output", help="new folder to write the result to")
    for job in (*JOBS, *LOOKUPS):
        subparser = add_command(
            job.__name__.replace("_", "-"), job, _get_doc_summary(job), job.__doc__
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one CLI option per parameter, expanding dataclasses into one option per field."""
    for parameter in _get_cli_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        base_help = _HELP.get(parameter.name, "")
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=_get_converter(param_type), required=True, help=base_help
            )
        else:
            default = parameter.default
            display_default = (
                ",".join(map(str, default)) if isinstance(default, tuple) else default
            )
            help_text = (
                f"{base_help} (default: {display_default})"
                if display_default
                else base_help
            )
            parser.add_argument(
                flag, type=_get_converter(param_type), default=default, help=help_text
            )


def _build_kwargs(target: Callable, options: Mapping[str, object]) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        is_dataclass = dataclasses.is_dataclass(param_type)
        name = parameter.name
        kwargs[name] = (
            param_type(**_build_kwargs(param_type, options))
            if is_dataclass
            else options[name]
        )
    return kwargs


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _get_converter(param_type: type) -> Callable[[str], object]:
    """Return the argument converter for a type, or for the first member of a union."""
    return _CONVERTERS.get(param_type) or _CONVERTERS[typing.get_args(param_type)[0]]


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
