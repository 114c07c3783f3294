"""Give the keys that a table kept in its rescue column columns of their own, in a wider table."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.functions import json_lines as J
from quayside.operators.ingest import key_counts
from quayside.operators.tables import LOAD_ID, Table
from quayside.plans.evolution import new_columns


def promote_rescued(table: Table, location: str, name: str) -> Table:
    """Write the rows of ``table`` to a new one that has a column for every key found in the payloads.

    Names and types follow the rules by which a stream adds columns.  A value
    that fits its new column leaves the payload, and so does a null; everything
    else stays there.  A payload with nothing left but the file's path becomes null.
    """
    parsed = J.with_parsed_lines(table.read(), J.RESCUE_COLUMN)
    payloads = parsed.where(F.col(J.RESCUE_COLUMN).isNotNull()).withColumn("file_id", F.lit(0)).withColumn("_all", F.lit(0))
    found = new_columns(key_counts(payloads, "json", "_all"), "_all", table.column_names)
    new = {r["name"]: r["type"] for r in found.orderBy("name").collect()}

    obj = F.col("_obj")
    rest = J.entries_without_column(obj, new)
    left = F.size(F.array_remove(F.map_keys(rest), J.FILE_PATH_KEY)) > 0
    kept = [F.col(f"`{n}`") for n in table.column_names if n != J.RESCUE_COLUMN]
    rows = parsed.select(*kept, F.when(left, J.object_text(rest, F.col("_text"))).alias(J.RESCUE_COLUMN), *J.typed_columns(obj, new), F.lit(0).alias(LOAD_ID))

    wide = Table.create(table.spark, location, name, table.columns + list(new.items()), properties=table.meta.properties)
    wide.write_loads(rows)
    wide.commit([(0, 0, None, wide.scan_load(0).count(), wide.meta.created_at)])
    return wide
