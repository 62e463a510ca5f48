"""Row hashes kept from run to run, so that a diff hashes only files it has not seen before.

Hashes are kept under the path, size and time of the file that holds their rows.  Copies in key
buckets share most files with their predecessors, so a later diff reads a key and two numbers a row
instead of whole rows with their large texts.  Each way of hashing (columns, types, large objects)
has a folder of its own.  A batch of hashes counts once the list of its files is written, so a job
that dies half-way leaves nothing that others would trust.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.functions.sizing import broadcast_if_small, measured_bytes
from duosync.operators.diff import row_hashes
from duosync.operators.fingerprint import SyncSpec
from duosync.session import cut_lineage
from duosync.sources.audit import new_id

# Raise this whenever the hashes of equal rows change, or the way they are kept.
VERSION = 2
FILE_FACTS = ("file_path", "file_size", "file_modification_time")


@dataclass(frozen=True)
class KeptHashes:
    root: str

    def _folder(self, df: DataFrame, spec: SyncSpec) -> str:
        types = [(f.name.lower(), f.dataType.simpleString()) for f in df.select(*spec.synced).schema.fields]
        way = sha256(repr((VERSION, spec.key, types, sorted(spec.lobs))).encode()).hexdigest()[:16]
        return f"{self.root}/{spec.table_name.lower()}-{way}"

    def row_hashes(self, df: DataFrame, spec: SyncSpec) -> DataFrame:
        """What ``duosync.operators.diff.row_hashes`` returns, for a table read from files."""
        spark, folder = df.sparkSession, self._folder(df, spec)

        def listed() -> DataFrame:
            try:
                return spark.read.schema("file string, batch string").parquet(f"{folder}/files")
            except AnalysisException:
                return spark.createDataFrame([], "file string, batch string")

        # Names of files only: no data pages are read, and Spark's driver lists them anyway.
        facts = df.select(*(f"_metadata.{f}" for f in FILE_FACTS)).distinct()
        files = cut_lineage(facts.select(
            F.concat_ws("|", "file_path", "file_size", F.unix_micros("file_modification_time")).alias("file"),
            F.xxhash64(*FILE_FACTS).alias("number"), "file_path"))
        new = files.join(listed(), "file", "left_anti").collect()
        if new:
            batch = new_id("hashes")
            fresh = df.where(F.col("_metadata.file_path").isin([r.file_path for r in new]))
            number = F.xxhash64(*(f"_metadata.{f}" for f in FILE_FACTS))
            hashed = row_hashes(fresh, spec, number.alias("__file"), F.lit(batch).alias("__batch"))
            hashed.write.mode("errorifexists").parquet(f"{folder}/{batch}")
            (spark.createDataFrame([(r.file, batch) for r in new], "file string, batch string")
             .coalesce(1).write.mode("append").parquet(f"{folder}/files"))
        # Runs at the same time may both have hashed a file: one batch counts.
        current = cut_lineage(files.join(listed(), "file").groupBy("file", "number").agg(F.max("batch").alias("batch")))
        batches = {r["batch"]: r["count"] for r in current.groupBy("batch").count().collect()}
        if not batches:
            return row_hashes(df, spec)
        kept = spark.read.parquet(*(f"{folder}/{b}" for b in batches))
        held = {r["batch"]: r["count"] for r in listed().groupBy("batch").count().collect()}
        if all(held[b] == n for b, n in batches.items()):
            # Every file that these batches hold is in force.
            return kept.drop("__file", "__batch")
        current = current.select(F.col("number").alias("__file"), F.col("batch").alias("__batch"))
        current = broadcast_if_small(current, measured_bytes(current))
        return kept.join(current, ["__file", "__batch"], "left_semi").drop("__file", "__batch")
