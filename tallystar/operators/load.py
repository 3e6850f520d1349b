"""Loading by column name into a typed layout, with rows that fail set aside.

Source columns are matched to the target's by name, ignoring case. A target
column with no source is null, extra source columns are dropped, and two source
columns matching one target column are an error. Each value is converted to the
target type; a row whose non-null value fails its conversion is a reject, while
nulls load as nulls. Conversion is a single projection, so the whole load stays
one scan inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallystar.functions.dates import parse_date_text, parse_datetime_text, trim_space

FAILED = "failed_columns"
CLEAN = "converted_cleanly"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


class AmbiguousColumnError(ValueError):
    """Two source columns match one target column when case is ignored."""


def match_by_name(source: StructType, target: StructType) -> dict[str, str | None]:
    """Map each target column to its source column, ignoring case."""
    by_lower: dict[str, list[str]] = {}
    for f in source.fields:
        by_lower.setdefault(f.name.lower(), []).append(f.name)
    mapping: dict[str, str | None] = {}
    for f in target.fields:
        found = by_lower.get(f.name.lower(), [])
        if len(found) > 1:
            raise AmbiguousColumnError(f"columns {found} all match {f.name!r}")
        mapping[f.name] = found[0] if found else None
    return mapping


def convert(c: Column, source: DataType, target: DataType) -> Column:
    """Convert ``c`` from ``source`` to ``target``; a value that cannot be
    converted becomes null. Non-whole numbers round half away from zero on
    their way to an integer; time text must have the accepted shape."""
    if source == target:
        return c
    if isinstance(target, _INTEGRAL):
        if isinstance(source, _FRACTIONAL):
            return F.round(c).try_cast(target)
        if isinstance(source, StringType):
            return F.round(trim_space(c).try_cast(DecimalType(38, 9))).try_cast(target)
        return c.try_cast(target)
    if isinstance(target, (DoubleType, FloatType, DecimalType)):
        return (trim_space(c) if isinstance(source, StringType) else c).try_cast(target)
    if isinstance(target, TimestampNTZType):
        if isinstance(source, StringType):
            return parse_datetime_text(c, allow_t_separator=False)
        return c.try_cast(target)
    if isinstance(target, DateType):
        if isinstance(source, StringType):
            return parse_date_text(c)
        if isinstance(source, (TimestampType, TimestampNTZType)):
            return c.cast("timestamp_ntz").cast("date")
        return c.try_cast(target)
    if isinstance(target, StringType):
        return c.cast("string")
    if isinstance(target, BooleanType):
        return (trim_space(c) if isinstance(source, StringType) else c).try_cast(target)
    return c.try_cast(target)


def convert_by_name(df: DataFrame, target: StructType, keep_source: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``target`` by name.

    Returns the target's columns, converted, then ``converted_cleanly`` (true
    when no value failed) and ``failed_columns``: the sorted lower-case names
    of target columns whose non-null source value failed to convert (empty
    for a clean row). Source columns listed in ``keep_source`` (matched
    ignoring case) ride along as ``source_<name>`` for reject reports.

    Both markers are plain boolean and array concatenation expressions, so
    the projection stays in generated code; a reader of only the loaded rows
    never builds the array."""
    mapping = match_by_name(df.schema, target)
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    failures: list[tuple[str, Column]] = []
    for f in target.fields:
        src = mapping[f.name]
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{src}`")
        value = convert(raw, types[src], f.dataType)
        out.append(value.alias(f.name))
        if types[src] != f.dataType:
            failures.append((f.name.lower(), raw.isNotNull() & value.isNull()))
    failures.sort(key=lambda item: item[0])
    clean = F.lit(True)
    for _, failed in failures:
        clean = clean & ~failed
    empty = F.array().cast("array<string>")
    if failures:
        failed_names = F.concat(*[F.when(cond, F.array(F.lit(name))).otherwise(empty) for name, cond in failures])
    else:
        failed_names = empty
    extra: list[Column] = []
    if keep_source:
        lower = {n.lower(): n for n in types}
        for name in keep_source:
            src = lower.get(name.lower())
            extra.append((F.col(f"`{src}`") if src else F.lit(None).cast("string")).alias(f"source_{name}"))
    return df.select(*out, clean.alias(CLEAN), failed_names.alias(FAILED), *extra)


def loaded_rows(converted: DataFrame, target: StructType) -> DataFrame:
    """The rows of a ``convert_by_name`` result that converted cleanly."""
    return converted.where(F.col(CLEAN)).select(*[f.name for f in target.fields])


def rejected_rows(converted: DataFrame) -> DataFrame:
    """The rows of a ``convert_by_name`` result that failed to convert."""
    return converted.where(~F.col(CLEAN))
