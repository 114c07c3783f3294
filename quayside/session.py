"""Where jobs keep their tables, checkpoints and ledgers.

Everything an ingest job writes lives under one workspace folder, which must
be on storage every executor can reach.  By default it is a fresh folder
under the cluster's ``spark.checkpoint.dir``; a caller can pass any other
shared location instead.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MERGE_SCHEMA_DEFAULT_CONF = "quayside.schema.autoMerge.enabled"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``.  Where a session on one machine has
    none, a private folder is created and set; a cluster must name one, as its
    executors do not share their disks.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "ingest") -> str:
    """A new, empty workspace folder under the shared root, unique per call."""
    return f"{shared_root(spark)}/quayside-{label}-{uuid.uuid4().hex[:12]}"


def merge_schema_default(spark: SparkSession) -> bool:
    """Session-wide default for sinks that do not say whether they merge new columns."""
    return str(spark.conf.get(MERGE_SCHEMA_DEFAULT_CONF, "false")).lower() == "true"


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows from the driver, which no Python worker has to start for."""
    types = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(types)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types), schema)
