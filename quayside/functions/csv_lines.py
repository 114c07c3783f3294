"""Column expressions for CSV order lines, bound to their file's header by name.

A file's header is its first non-blank line.  Every later non-blank line is
split with CSV quoting (doubled quotes inside quoted fields) and its fields
are paired with the header names, giving the same ``map<string, ...>`` shape
as a JSON object so that inference, drift checks and rescue work alike for
both formats.  Empty fields are null.  Everything stays in built-in
functions; the only join attaches each file's header to its lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_lines as J

HEADER = "header"
# A quoted field, in which quotes are doubled; and any field with the comma before it.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf",(?:{QUOTED}(?=,|\z)|[^,]*+)"


def split_fields(value: Column) -> Column:
    """Fields of one CSV line, split at commas outside quotes, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(FIELD), F.lit(0))
    return F.transform(fields, _unquoted)


def _unquoted(field: Column) -> Column:
    inner = field.substr(F.lit(3), F.length(field) - 3)
    return F.when(field.rlike(f"^,{QUOTED}$"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field.substr(F.lit(2), F.length(field)))


def header_names(value: Column) -> Column:
    """Header names in file order: surrounding white space removed, case kept."""
    return F.transform(split_fields(value), J.trimmed)


def distinct_names(header: Column) -> Column:
    """The names that fields bind to: an empty or repeated name gives way to the field's place, such as ``_c2``."""
    first = lambda name, i: (name != "") & (F.array_position(header, name) == i + 1)
    return F.transform(header, lambda name, i: F.when(first(name, i), name).otherwise(_place(i)))


def _place(i: Column) -> Column:
    return F.concat(F.lit("_c"), i.cast("string"))


def with_parsed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_kind`` (blank, header or object) and ``_obj`` (name -> field text).

    ``lines`` must carry ``file_id`` and ``line_no``, which may be anything that
    orders a file's lines.  Fields without a name of their own, also those
    beyond the header's end, are named by their place and so end up rescued.
    """
    first = lines.where(~J.is_blank(value)).groupBy("file_id").agg(F.min(F.struct("line_no", value)).alias("_first"))
    headers = first.select("file_id", F.col("_first.line_no").alias("_header_no"), distinct_names(header_names(F.col(f"_first.{value}"))).alias("_header"))
    kind = (
        F.when(J.is_blank(value), F.lit(J.BLANK))
        .when(F.col("line_no") == F.col("_header_no"), F.lit(HEADER))
        .otherwise(F.lit(J.OBJECT))
    )
    lines = lines.join(headers, "file_id", "left").withColumn("_kind", kind)
    pairs = F.arrays_zip(F.col("_header").alias("name"), split_fields(F.col(value)).alias("field"))
    entries = F.transform(pairs, lambda p, i: F.struct(F.coalesce(p["name"], _place(i)), F.nullif(p["field"], F.lit(""))))
    obj = F.when(F.col("_kind") == F.lit(J.OBJECT), F.map_from_entries(entries))
    return lines.withColumn("_obj", obj).drop("_header_no", "_header")


def value_kind(v: Column) -> Column:
    """Kind of a CSV field, in the terms JSON inference uses."""
    t = F.trim(v)
    is_int = t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("bigint").isNotNull()
    is_num = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    is_bool = F.lower(t).isin("true", "false")
    return (
        F.when(v.isNull(), F.lit("VOID"))
        .when(is_int, F.lit(J.BIGINT))
        .when(is_num, F.lit(J.DOUBLE))
        .when(is_bool, F.lit(J.BOOLEAN))
        .otherwise(F.lit(J.STRING))
    )


def typed_value(v: Column, dtype: str) -> Column:
    kind = value_kind(v)
    t = F.trim(v)
    if dtype == J.BIGINT:
        return F.when(kind == F.lit(J.BIGINT), t.cast("bigint"))
    if dtype == J.DOUBLE:
        return F.when(kind.isin(J.BIGINT, J.DOUBLE), t.cast("double"))
    if dtype == J.BOOLEAN:
        return F.when(kind == F.lit(J.BOOLEAN), F.lower(t) == F.lit("true"))
    return v


def typed_columns(obj: Column, columns: Mapping[str, str]) -> list[Column]:
    return [typed_value(obj.getItem(n), d).cast(J.spark_type(d)).alias(n) for n, d in columns.items()]


def _fits(kind: Column, dtype: str) -> Column:
    if dtype == J.BIGINT:
        return kind == F.lit(J.BIGINT)
    if dtype == J.DOUBLE:
        return kind.isin(J.BIGINT, J.DOUBLE)
    if dtype == J.BOOLEAN:
        return kind == F.lit(J.BOOLEAN)
    return F.lit(True)


def rescued_entries(obj: Column, columns: Mapping[str, str]) -> Column:
    """Fields whose text does not fit their column, and fields with no column, in header order."""
    names = list(columns)

    def keep(k: Column, v: Column) -> Column:
        kind = value_kind(v)
        fit = None
        for dtype in (J.BIGINT, J.DOUBLE, J.BOOLEAN):
            cols = [n for n, d in columns.items() if d == dtype]
            if cols:
                fit = F.when(k.isin(*cols), _fits(kind, dtype)) if fit is None else fit.when(k.isin(*cols), _fits(kind, dtype))
        fit = F.lit(True) if fit is None else fit.otherwise(F.lit(True))
        known = k.isin(*names) if names else F.lit(False)
        return (~known & v.isNotNull()) | (v.isNotNull() & ~fit)

    return F.transform_keys(F.map_filter(obj, keep), lambda k, v: J.escape_key(k))


def rescue_payload(value: Column, obj: Column, kind: Column, path: Column, columns: Mapping[str, str]) -> Column:
    entries = rescued_entries(obj, columns)
    return F.when(
        (kind == F.lit(J.OBJECT)) & (F.size(entries) > 0),
        F.to_json(F.map_concat(entries, F.create_map(F.lit(J.FILE_PATH_KEY), path))),
    )
