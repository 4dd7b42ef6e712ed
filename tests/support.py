"""Test helpers for building small tables, running SQL over them and comparing results."""

import itertools
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.intervals import parse_interval_ms
from wickline.schemas import CANDLE_ARCHIVE, DATASETS
from wickline.sources.files import get_dataset_path


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_flat_candles(
    spark, closes, interval="1m", starts=None, symbol="ABC"
) -> DataFrame:
    """Build one candle archive series with all OHLC prices set to the close and no gaps by default."""
    interval_ms = parse_interval_ms(interval)
    starts = itertools.count(0, interval_ms) if starts is None else starts
    rows = [
        (seq, symbol, interval, start, start + interval_ms, *[float(close)] * 4, 1.0)
        for seq, (start, close) in enumerate(zip(starts, closes))
    ]
    return frame(spark, rows, CANDLE_ARCHIVE)


def write_rows(path: Path, rows, schema: str) -> str:
    """Write rows to a single Parquet file with timezone-naive timestamps."""
    table = make_arrow_table(rows, schema)
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.cast(pa.schema(naive_fields)), path)
    return str(path)


class FileStreamSource:
    """A streaming input directory. Each ``add`` writes a new file and continues the ``seq`` numbering."""

    def __init__(self, base_dir, schema):
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.count = 0

    def add(self, *rows) -> str:
        rows_with_seq = [(self.count + n, *row) for n, row in enumerate(rows)]
        write_rows(self.folder / f"{self.count}.parquet", rows_with_seq, self.schema)
        self.count += len(rows)
        return str(self.folder)


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run DuckDB SQL over the datasets in a directory."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = get_dataset_path(data_dir, name)
            if Path(path).exists():
                connection.read_parquet(path).create_view(name)
        return connection.sql(statement).to_arrow_table()


def trade_json(symbol="ABC", price=1.0, size=1.0, time=0, **extra) -> str:
    return json.dumps(
        {"s": symbol, "p": str(price), "q": str(size), "E": time, **extra}
    )


def candle_json(symbol="ABC", interval="1m", start=0, close=1.0, **overrides) -> str:
    bounds = {"window_start": start, "window_end": start + 60_000}
    measures = {"open": 1.0, "high": 9.0, "low": 0.5, "close": close, "volume": 2.0}
    return json.dumps(
        {"symbol": symbol, "interval": interval, **bounds, **measures, **overrides}
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            actual_item.type.id == expected_item.type.id
        ), f"{actual_item} is not {expected_item}"
    assert actual.num_rows == expected.num_rows

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        scalar_fields = (
            field for field in table.schema if not pa.types.is_nested(field.type)
        )
        sort_fields = sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
        return table.sort_by(
            [(field.name, "ascending") for field in sort_fields]
        ).to_pylist()

    for actual_item, expected_item in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_item == expected_item or _is_close(
            actual_item, expected_item
        ), f"{actual_item} is not {expected_item}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_is_close, found.values(), wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
