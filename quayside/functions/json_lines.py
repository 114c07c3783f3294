"""Column expressions for JSON order lines.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so parsing, typing and rescue stay inside the JVM and inside
whole-stage code generation; no Python runs per row.

A line is classified once (``line_kind``) and parsed once into a
``map<string, variant>`` (``parse_object``).  The variant keeps each value's
JSON type, which drives both schema inference and the decision whether a
value fits its column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column types a JSON value can be inferred as, in the widening order used
# by inference: integers, then any number, then booleans, else text.
BIGINT = "BIGINT"
DOUBLE = "DOUBLE"
BOOLEAN = "BOOLEAN"
STRING = "STRING"
TYPES = (BIGINT, DOUBLE, BOOLEAN, STRING)

# Kinds of a line.
BLANK = "blank"
OBJECT = "object"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"

RESCUE_COLUMN = "_rescued_data"
FILE_PATH_KEY = "_file_path"
CORRUPT_KEY = "_corrupt_record"

RAW_TYPE = "map<string,variant>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NUMBER = "-?[0-9][0-9.eE+-]*"
TEXT_OR_NUMBER = rf'("[^"\\]*+(?:\\.[^"\\]*+)*+")|({NUMBER})'
# After a key: a nested value, or a number that is not simply a 64-bit integer.
UNLIKE_ITS_VALUE = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE]|-?[0-9]{19})'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: Column | str) -> Column:
    """The line without surrounding white space (spaces, tabs, CR, LF)."""
    return F.btrim(_col(value), F.lit(" \t\n\x0b\f\r"))


def is_blank(value: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    return ~_col(value).rlike(r"\S")


def parse_object(value: Column | str) -> Column:
    """Parse a line into ``map<string, variant>``; null unless it is exactly one JSON object.

    The line is read as the only element of an array, as text after an object
    would otherwise be passed over.

    Top-level duplicate keys survive in the map, so ``line_kind`` can tell
    them apart; nested values keep their JSON type inside the variant.
    """
    return F.transform(F.array(_elements(value)), _only)[0]


def _elements(value: Column | str) -> Column:
    return F.from_json(F.concat(F.lit("["), trimmed(value), F.lit("]")), f"array<{RAW_TYPE}>", STRICT_JSON)


def _only(elements: Column) -> Column:
    return F.when(F.size(elements) == 1, elements[0])


def line_kind(value: Column | str, raw: Column | None = None) -> Column:
    """Classify a line: blank, object, duplicate_key, not_object or not_json."""
    t = trimmed(value)
    m = parse_object(value) if raw is None else raw
    keys = F.map_keys(m)
    return (
        F.when(t == F.lit(""), F.lit(BLANK))
        .when(m.isNotNull() & (F.size(keys) == F.size(F.array_distinct(keys))), F.lit(OBJECT))
        .when(m.isNotNull(), F.lit(DUPLICATE_KEY))
        .when(F.try_parse_json(t).isNotNull(), F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )


def valid_object(raw: Column, kind: Column) -> Column:
    """The parsed map of a line that is one JSON object with distinct keys, else null.

    Value extraction and rescue must read this rather than the raw map, since
    a map with repeated keys cannot be filtered or re-keyed.
    """
    return F.when(kind == F.lit(OBJECT), raw)


def value_kind(v: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, STRING, OBJECT<..>, ARRAY<..> or VOID."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(BIGINT, DOUBLE, "FLOAT") | kind.startswith("DECIMAL")


def fits(kind: Column, dtype: str) -> Column:
    """Whether a value of JSON ``kind`` fits a column of ``dtype``.

    BIGINT takes 64-bit integers only; DOUBLE takes any number; BOOLEAN takes
    true/false; STRING takes anything.
    """
    if dtype == BIGINT:
        return kind == F.lit(BIGINT)
    if dtype == DOUBLE:
        return _is_number(kind)
    if dtype == BOOLEAN:
        return kind == F.lit(BOOLEAN)
    return F.lit(True)


def spelled_texts(value: Column | str, obj: Column) -> Column:
    """The line's values as compact JSON texts by key, numbers marked; null if the parsed object keeps every value's spelling.

    A variant forgets how a number was spelled, and sorts nested keys.  So lines
    that may hold such values are read once more, with numbers as texts that begin
    with a control character, which valid JSON text only holds in escaped form.
    """
    marked = F.regexp_replace(_col(value), TEXT_OR_NUMBER, "$1\u0001$2\u0002")
    for mark, text in (("\u0001\u0002", ""), ("\u0001", '"\\u0001'), ("\u0002", '"')):
        marked = F.replace(marked, F.lit(mark), F.lit(text))
    return F.when(obj.isNotNull() & _col(value).rlike(UNLIKE_ITS_VALUE), F.from_json(marked, "map<string,string>", STRICT_JSON))


def as_written(texts: Column, name: Column, v: Column) -> Column:
    """The value ``v`` under ``name`` as compact JSON, with its numbers spelled and its keys ordered as in the line.

    ``texts`` are the line's ``spelled_texts``.
    """
    found = F.regexp_replace(texts[name], rf'^\x{{1}}|"\\u0001({NUMBER})"', "$1")
    return F.when(value_kind(v).isin(STRING, BOOLEAN, "VOID"), F.to_json(v)).otherwise(F.coalesce(found, F.to_json(v)))


def object_text(entries: Column, texts: Column, named: Callable[[Column], Column] = lambda key: key, last: Column | None = None) -> Column:
    """Parsed entries as one compact JSON object, with values ``as_written``; ``last`` is a further member's text."""
    member = lambda e: F.concat(F.to_json(named(e["key"]).cast("variant")), F.lit(":"), as_written(texts, e["key"], e["value"]))
    members = F.transform(F.map_entries(entries), member)
    members = members if last is None else F.array_append(members, last)
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def typed_value(v: Column, dtype: str, written: Column) -> Column:
    """The variant ``v`` as a column of ``dtype``, or null when it does not fit.

    STRING columns take text as is and any other JSON value as it is ``written``.
    """
    kind = value_kind(v)
    if dtype == BIGINT:
        return F.when(kind == F.lit(BIGINT), F.variant_get(v, "$", "bigint"))
    if dtype == DOUBLE:
        return F.when(_is_number(kind), F.variant_get(v, "$", "double"))
    if dtype == BOOLEAN:
        return F.when(kind == F.lit(BOOLEAN), F.variant_get(v, "$", "boolean"))
    return (
        F.when(kind == F.lit(STRING), F.variant_get(v, "$", "string"))
        .when(v.isNotNull() & ~F.is_variant_null(v), written)
    )


def spark_type(dtype: str) -> str:
    return {BIGINT: "bigint", DOUBLE: "double", BOOLEAN: "boolean", STRING: "string"}[dtype]


def typed_columns(obj: Column, columns: Mapping[str, str]) -> list[Column]:
    """One typed column per entry of ``columns`` (name -> type), read from ``valid_object`` and the line's ``_text``."""
    out = []
    for name, dtype in columns.items():
        v = obj.getItem(name)
        out.append(typed_value(v, dtype, as_written(F.col("_text"), F.lit(name), v)).cast(spark_type(dtype)).alias(name))
    return out


def escape_key(k: Column) -> Column:
    """Rescued keys that start with ``_`` get one more ``_`` so they never clash with ours."""
    return F.when(k.startswith("_"), F.concat(F.lit("_"), k)).otherwise(k)


def entries_without_column(raw: Column, columns: Mapping[str, str]) -> Column:
    """Entries of the parsed object that do not land in a column.

    That is every key without a column, and every non-null value whose JSON
    type does not fit its column.  Keys compare case-sensitively and keep
    their input order.
    """
    names = list(columns)
    by_type = {t: [n for n, d in columns.items() if d == t] for t in TYPES}

    def keep(k: Column, v: Column) -> Column:
        kind = value_kind(v)
        fit = F.lit(True)
        cases = None
        for dtype in (BIGINT, DOUBLE, BOOLEAN):
            if by_type[dtype]:
                cond = k.isin(*by_type[dtype])
                cases = F.when(cond, fits(kind, dtype)) if cases is None else cases.when(cond, fits(kind, dtype))
        if cases is not None:
            fit = cases.otherwise(F.lit(True))
        known = k.isin(*names) if names else F.lit(False)
        return ~known | (~F.is_variant_null(v) & ~fit)

    return F.map_filter(raw, keep)


def rescue_payload(value: Column, obj: Column, kind: Column, path: Column, columns: Mapping[str, str]) -> Column:
    """The ``_rescued_data`` text of a line.

    Null when everything fitted; otherwise a compact JSON object of the
    rescued keys with their values as the line spells them, then ``_file_path``.
    A line that is not one JSON object with distinct keys is kept whole under
    ``_corrupt_record``.
    """
    path_member = F.concat(F.lit(f'"{FILE_PATH_KEY}":'), F.to_json(path.cast("variant")))
    rescued = lambda entries: F.when(F.size(entries) > 0, object_text(entries, F.col("_text"), escape_key, path_member))
    # Few lines hold a misfit, and without one the keys alone decide.
    misfits = [~F.is_variant_null(obj[n]) & ~fits(value_kind(obj[n]), d) for n, d in columns.items() if d != STRING]
    unknown = F.map_filter(obj, lambda k, v: ~k.isin(*columns)) if columns else obj
    corrupt = F.concat(F.lit(f'{{"{CORRUPT_KEY}":'), F.to_json(value.cast("variant")), F.lit(","), path_member, F.lit("}"))
    return (
        F.when(kind == F.lit(BLANK), F.lit(None).cast("string"))
        .when(kind != F.lit(OBJECT), corrupt)
        .when(F.array_contains(F.array(F.lit(False), *misfits), True), rescued(entries_without_column(obj, columns)))
        .otherwise(rescued(unknown))
    )


def mistyped_entries(obj: Column, columns: Mapping[str, str]) -> Column:
    """Map of column keys whose non-null value does not fit the column's type."""
    known = {n: d for n, d in columns.items() if d != STRING}
    if not known:
        return F.map_filter(obj, lambda k, v: F.lit(False))
    return F.map_filter(entries_without_column(obj, columns), lambda k, v: k.isin(*list(known)))


def text_columns(obj: Column, names: list[str]) -> list[Column]:
    """Each named key as text: strings as they are, other JSON values as compact JSON.

    This is how a batch load reads its source before its select list casts.
    """
    return typed_columns(obj, dict.fromkeys(names, STRING))


def with_parsed_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_raw``, ``_kind``, ``_obj`` and ``_text`` to a frame of lines, parsing each line once.

    The steps are separate projections on purpose: ``_elements`` and ``_raw`` are
    used several times by the later steps, and keeping them as columns stops the
    optimizer from inlining (and so re-running) the JSON parse.  A lambda would do
    so too, but Spark interprets what is within one instead of compiling it.
    """
    df = df.withColumn("_elements", _elements(value)).withColumn("_raw", _only(F.col("_elements"))).drop("_elements")
    df = df.withColumn("_kind", line_kind(value, F.col("_raw")))
    df = df.withColumn("_obj", valid_object(F.col("_raw"), F.col("_kind")))
    return df.withColumn("_text", spelled_texts(value, F.col("_obj")))
