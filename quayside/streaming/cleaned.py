"""Pass a growing table's rows on to a clean table with declared types, and set aside those that will not cast."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import json_lines as J
from quayside.operators.ingest import BeforeCommit
from quayside.operators.tables import COMMITS_SCHEMA, LOAD_ID, Table

REJECTED = "rejected"


def cast_text(text: Column, dtype: str) -> Column:
    """``text`` as ``dtype``, or null: whole numbers from digits only, dates from the text's leading yyyy-mm-dd."""
    if dtype in ("int", "bigint"):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype))
    if dtype == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(text, 1, 10).try_cast(dtype))
    return text.try_cast(dtype)


def cleaned(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The columns ``types`` of ``rows``, the payload, and in ``rejected`` the names of values that will not cast.

    A value that is null in its column, or has none, is looked up in the
    payload.  Nulls are accepted.  An invalid line is rejected as a whole, and
    ``rejected`` then names the payload's key for it.
    """
    names = rows.columns
    if J.RESCUE_COLUMN not in names:
        rows = rows.withColumn(J.RESCUE_COLUMN, F.lit(None).cast("string"))
    parsed = J.with_parsed_lines(rows, J.RESCUE_COLUMN)
    rescued = dict(zip(types, J.text_columns(F.col("_obj"), list(types))))
    texts = [F.coalesce(F.col(f"`{n}`").cast("string"), c) if n in names else c for n, c in rescued.items()]
    invalid = F.coalesce(F.array_contains(F.map_keys("_obj"), J.CORRUPT_KEY), F.lit(False))
    found = parsed.select(*[t.alias(n) for n, t in zip(types, texts)], J.RESCUE_COLUMN, invalid.alias("_invalid"))
    failed = [F.when(F.col(f"`{n}`").isNotNull() & cast_text(F.col(f"`{n}`"), t).isNull(), F.lit(n)) for n, t in types.items()]
    reason = F.when(F.col("_invalid"), J.CORRUPT_KEY).otherwise(F.nullif(F.concat_ws(",", *failed), F.lit("")))
    return found.select(*[cast_text(F.col(f"`{n}`"), t).alias(n) for n, t in types.items()], J.RESCUE_COLUMN, reason.alias(REJECTED))


def pass_on(source: Table, types: Mapping[str, str], accepted: str, quarantine: str, checkpoint: str, trigger: dict | None = None, before_commit: BeforeCommit | None = None) -> StreamingQuery:
    """Stream each newly committed load of ``source`` into the tables at ``accepted`` and ``quarantine``.

    The stream follows the source's commit log, so it meets every load once,
    also after the source was widened or compacted.  Each batch is one load of
    either table; a replayed batch passes over what is committed already.
    """
    spark, columns = source.spark, list(types.items())
    for location, extra in ((accepted, []), (quarantine, [(J.RESCUE_COLUMN, "string"), (REJECTED, "string")])):
        if not Table.exists(spark, location):
            Table.create(spark, location, location.rstrip("/").rsplit("/", 1)[-1], columns + extra)

    def handle(commits: DataFrame, batch_id: int) -> None:
        rows = Table.open(spark, source.location).read(with_load_id=True)
        new = commits.select(F.col("load_id").alias(LOAD_ID))
        judged = cleaned(rows.join(new, LOAD_ID, "left_semi").drop(LOAD_ID), types).withColumn(LOAD_ID, F.lit(batch_id))
        good = judged.where(F.col(REJECTED).isNull()).drop(J.RESCUE_COLUMN, REJECTED)
        for location, part in ((accepted, good), (quarantine, judged.where(F.col(REJECTED).isNotNull()))):
            table = Table.open(spark, location)
            if table.is_committed(batch_id):
                continue
            table.write_loads(part)
            if before_commit:
                before_commit([batch_id])
            count = table.row_counts([batch_id]).get(batch_id, 0)
            table.commit([(batch_id, batch_id, None, count, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))])

    # As a pattern, the path may be absent until the first load is committed.
    log = spark.readStream.schema(COMMITS_SCHEMA).option("maxFileAge", "36500d").parquet(f"{source.location}/{{_commits}}")
    writer = log.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
