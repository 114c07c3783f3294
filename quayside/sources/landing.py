"""The landing zone as two tables: landed file versions and their physical lines.

``files`` has one row per landed file version (``file_id``, ``path``,
``name``, ``source_dir``, ``file_format``, ``size``, ``modification_time``,
``landed_at``); ``lines`` has one row per physical line (``file_id``,
``line_no``, ``value``), exactly as Spark's text reader returns a file.  A
directory on shared storage can be turned into the same two frames with
``from_directory``, so every job below runs on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMNS = ["file_id", "path", "name", "source_dir", "file_format", "size", "modification_time", "landed_at"]


@dataclass
class LandingZone:
    files: DataFrame
    lines: DataFrame
    folder: str | None = None

    @staticmethod
    def from_tables(spark: SparkSession, folder: str) -> LandingZone:
        folder = folder.rstrip("/")
        return LandingZone(
            spark.read.parquet(f"{folder}/landing_files.parquet"),
            spark.read.parquet(f"{folder}/landing_lines.parquet"),
            folder,
        )

    @staticmethod
    def from_directory(spark: SparkSession, directory: str, file_format: str = "json") -> LandingZone:
        """Describe the files currently in ``directory`` as a landing zone.

        The file's modification time stands in for its landing time; ids are
        derived from the path, which is a file's identity for every loader.
        """
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory)
        path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
        files = listing.select(
            F.xxhash64(path).alias("file_id"),
            path.alias("path"),
            F.element_at(F.split(path, "/"), -1).alias("name"),
            F.lit(directory.rstrip("/") + "/").alias("source_dir"),
            F.lit(file_format).alias("file_format"),
            F.col("length").alias("size"),
            (F.unix_micros(F.col("modificationTime")) / 1000).cast("bigint").alias("modification_time"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        )
        text = spark.read.option("recursiveFileLookup", "true").text(directory)
        text = text.select("value", F.regexp_replace(F.try_url_decode(F.col("_metadata.file_path")), r"^file:(//)?", "").alias("path"))
        from pyspark.sql import Window

        # Line numbers follow the reader's order within each file.
        text = text.withColumn("_pos", F.monotonically_increasing_id())
        w = Window.partitionBy("path").orderBy("_pos")
        lines = text.select(
            F.xxhash64("path").alias("file_id"), F.row_number().over(w).cast("int").alias("line_no"), "value"
        )
        return LandingZone(files, lines)

    def arrivals(self, source_dir: str) -> DataFrame:
        """The files of a landing folder as a stream."""
        # A stream source takes a folder or a pattern, so this also reads a table that is one file.
        arriving = self.files.sparkSession.readStream.schema(self.files.schema).option("maxFileAge", "36500d")
        return arriving.parquet(f"{self.folder}/{{landing_files}}.parquet").where(F.col("source_dir") == F.lit(source_dir))

    def folder_files(self, source_dir: str) -> DataFrame:
        return self.files.where(F.col("source_dir") == F.lit(source_dir))

    def lines_of(self, files: DataFrame, keep: list[str]) -> DataFrame:
        """Lines of the given file versions, with the listed file columns attached.

        ``files`` is usually far smaller than ``lines``; adaptive execution turns
        this into a broadcast join when its measured size allows, and into a
        shuffle join (with skew splitting for very large files) otherwise.
        """
        return self.lines.join(files.select("file_id", *[c for c in keep if c != "file_id"]), "file_id")
