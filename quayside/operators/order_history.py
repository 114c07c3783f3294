"""The history of each order's status, from every record that any landing folder holds of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import csv_lines as C
from quayside.functions import json_lines as J
from quayside.sources.landing import LandingZone


def status_records(landing: LandingZone, file_format: str) -> DataFrame:
    """The records of one format that have a 64-bit ``order_id`` and an ``order_status`` of text."""
    files = landing.files.where(F.col("file_format") == file_format)
    lines = landing.lines_of(files, ["source_dir", "landed_at"])
    fmt = C if file_format == "csv" else J
    parsed = fmt.with_parsed_lines(lines)
    order, status = F.col("_obj")["order_id"], F.col("_obj")["order_status"]
    if file_format == "csv":
        columns = [C.typed_value(order, J.BIGINT), status]
    else:
        text = F.when(J.value_kind(status) == J.STRING, F.variant_get(status, "$", "string"))
        columns = [J.typed_value(order, J.BIGINT, F.lit(None)), text]
    place = ["landed_at", "file_id", "line_no", "source_dir"]
    records = parsed.select(columns[0].cast("bigint").alias("order_id"), columns[1].alias("order_status"), *place)
    return records.where(F.col("order_id").isNotNull() & (F.col("order_status") != ""))


def status_history(zones: list[LandingZone]) -> DataFrame:
    """One row for each spell of an order in one status: when it began and ended, and which folder reported it first.

    An order's records follow each other by landing, file and line.
    """
    records = reduce(DataFrame.unionByName, [status_records(z, f) for z in zones for f in ("json", "csv")])
    order = Window.partitionBy("order_id").orderBy("landed_at", "file_id", "line_no")
    changed = F.coalesce(F.lag("order_status").over(order) != F.col("order_status"), F.lit(True)).cast("long")
    spells = records.withColumn("changed", changed).withColumn("change_no", F.sum("changed").over(order))
    first = F.min(F.struct("landed_at", "file_id", "line_no", "source_dir")).alias("first")
    spells = spells.groupBy("order_id", "change_no", "order_status").agg(first, F.count("*").alias("records"))
    began = F.col("first.landed_at")
    ended = F.lead(began).over(Window.partitionBy("order_id").orderBy("change_no"))
    return spells.select("order_id", "change_no", "order_status", began.alias("valid_from"), ended.alias("valid_to"), "records", F.col("first.source_dir").alias("source_dir"))
