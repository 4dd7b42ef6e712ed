"""JSON message parsing and serialization using built-in Spark expressions."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

from wickline.functions.numbers import any_of, all_finite
from wickline.schemas import FIELDS

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
# Matches non-string JSON values that have been parsed as strings.
_NON_STRING_VALUE_PATTERN = r'\A([\[{"]|(true|false|-?\d[\d.eE+-]*)\z)'
# Key of the wrapper object used to parse payloads. It is random so that a payload cannot close the
# wrapper early and forge the end marker to appear well-formed.
_SENTINEL = f"seal{secrets.token_hex(6)}"


@dataclass(frozen=True)
class ValueKind:
    """The Spark type to parse a JSON value as, and a converter that returns null if invalid."""

    parsed_as: str
    convert: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """Mapping from a required JSON key to its output column."""

    key: str
    column: str
    kind: ValueKind


def _finite_or_null(value: Column) -> Column:
    return when(all_finite(value), value)


def _parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), _finite_or_null(text.try_cast("double")))


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


TEXT = ValueKind("string", lambda value: value)
DECIMAL = ValueKind("string", _parse_decimal)
INTEGER = ValueKind("string", _parse_integer)
UNQUOTED_DECIMAL = ValueKind("double", _finite_or_null)
UNQUOTED_INTEGER = ValueKind("bigint", lambda value: value)

# Fields of an exchange trade event.
SYMBOL = Field("s", "symbol", TEXT)
PRICE = Field("p", "price", DECIMAL)
SIZE = Field("q", "trade_size", DECIMAL)
EVENT_TIME = Field("E", "event_ts", INTEGER)
TRADE_FIELDS = (SYMBOL, PRICE, SIZE, EVENT_TIME)

# Fields of a candle message, in serialization order.
CANDLE_FIELDS = (
    Field("symbol", "symbol", TEXT),
    Field("interval", "interval_label", TEXT),
    Field("window_start", "window_start", UNQUOTED_INTEGER),
    Field("window_end", "window_end", UNQUOTED_INTEGER),
    *(Field(key, column, UNQUOTED_DECIMAL) for key, column in FIELDS.items()),
)


def candle_json() -> Column:
    """Serialize a row's nine candle fields as a JSON message."""
    return to_json(
        struct(*(col(field.column).alias(field.key) for field in CANDLE_FIELDS))
    )


def parse_payload(
    messages_df: DataFrame, fields: Sequence[Field], under: str | None = None
) -> DataFrame:
    """Add a typed column per field of the JSON ``payload``, or of the object at key ``under``.

    ``reason`` is null for a valid message, otherwise ``not_an_object``, ``missing`` or
    ``bad_value``. ``bad_key`` is the first key that failed validation.
    """
    parsed_df = _with_parsed_body(messages_df, fields, under)
    body = col("_body")
    values = {field.key: field.kind.convert(body[field.key]) for field in fields}
    if text_keys := [field.key for field in fields if field.kind is TEXT]:
        parsed_df = parsed_df.withColumn(
            "_variants", _parse_variants_if_ambiguous(body, text_keys, under)
        )
        for key in text_keys:
            is_string = (
                schema_of_variant(_get_nested_object(col("_variants"), under)[key])
                == "STRING"
            )
            values[key] = when(col("_variants").isNull() | is_string, values[key])

    decoded = struct(
        *(values[field.key].alias(field.column) for field in fields),
        array(*(body[field.key].isNull() for field in fields)).alias("_absent"),
        col("_json.fault").isNull().alias("_is_well_typed"),
        body.isNull().alias("_is_no_object"),
    )
    reason = when(col("_is_no_object"), "not_an_object")
    bad_key = when(col("_is_no_object"), None)
    for index, field in enumerate(fields):
        is_invalid = col(field.column).isNull()
        is_missing = col("_absent")[index] & col("_is_well_typed")
        reason = reason.when(
            is_invalid, when(is_missing, "missing").otherwise("bad_value")
        )
        bad_key = bad_key.when(is_invalid, field.key)
    # The generator blocks predicate pushdown, so each payload is decoded only once.
    return parsed_df.select(*messages_df.columns, inline(array(decoded))).select(
        *messages_df.columns,
        *(field.column for field in fields),
        reason.alias("reason"),
        bad_key.alias("bad_key"),
    )


def _with_parsed_body(
    messages_df: DataFrame, fields: Sequence[Field], under: str | None
) -> DataFrame:
    """Add the parser output as ``_json`` and the raw fields of well-formed objects as ``_body``."""
    document_type = _build_struct_type(
        {field.key: field.kind.parsed_as for field in fields}, under
    )
    element_type = f"{document_type.removesuffix('>')}, {_SENTINEL}: boolean>"
    # from_json ignores trailing content after the first value. Wrapping makes it a parse error.
    wrapper = from_json(
        concat(
            lit(f'{{"{_SENTINEL}":['), "payload", lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} array<{element_type}>, fault string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"},
    )
    elements = col("_json")[_SENTINEL]
    is_well_formed = (size(elements) == 2) & get(elements, 1)[_SENTINEL]
    if all(field.kind.parsed_as == "string" for field in fields):
        # Any value can be parsed as a string, so a corrupt record must be a syntax error.
        is_well_formed &= col("_json.fault").isNull()
    document = when(is_well_formed, get(elements, 0))
    return messages_df.withColumn("_json", wrapper).withColumn(
        "_body", _get_nested_object(document, under)
    )


def _parse_variants_if_ambiguous(
    body: Column, keys: Sequence[str], under: str | None
) -> Column:
    """Reparse ``keys`` as variants in the rare case that a JSON type is ambiguous (7 vs. "7").

    String values are never read from variants, as Spark decodes them with the JVM default charset.
    """
    is_ambiguous = any_of(body[key].rlike(_NON_STRING_VALUE_PATTERN) for key in keys)
    variant_schema = _build_struct_type(dict.fromkeys(keys, "variant"), under)
    return when(is_ambiguous, from_json("payload", variant_schema))


def _build_struct_type(key_types: Mapping[str, str], under: str | None) -> str:
    fields_ddl = ", ".join(
        f"`{key}`: {key_type}" for key, key_type in key_types.items()
    )
    return (
        f"struct<`{under}`: struct<{fields_ddl}>>" if under else f"struct<{fields_ddl}>"
    )


def _get_nested_object(document: Column, under: str | None) -> Column:
    return document[under] if under else document
