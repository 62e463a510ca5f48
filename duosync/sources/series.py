"""Which copies of a store's tables are in force.

Jobs never change the files of a store: they write new copies beside it.  Runs over one store form
a *series*, and each run starts from the copies that the series wrote last.  So a second sync finds
nothing to do, and a repair or a restore holds for the next sync.

A table's new copies, of both sides, are recorded together in one file after all of them are
written.  A run that dies before that leaves the old pair in force.

Each job has a series of its own, so that trying one out leaves the others' input alone.  With the
session setting ``spark.duosync.series`` all jobs share the series it names.  Start a new series when
the store gets a new export.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.sources.audit import AuditStore
from duosync.sources.files import read_copy, read_table, side_file

SERIES_CONF = "spark.duosync.series"


@dataclass(frozen=True)
class Series:
    spark: SparkSession
    audit: AuditStore
    root: str
    job: str

    @property
    def name(self) -> str:
        return self.spark.conf.get(SERIES_CONF, self.job)

    def paths(self) -> dict[tuple[str, str | None], tuple[str, ...]]:
        """The datasets that make up the newest copy of each table and side this series has written."""
        copies = self.audit.read(self.spark, "copy").filter(
            (F.col("store") == self.root.rstrip("/")) & (F.col("series") == self.name))
        newest = (copies.groupBy("table_name", "side", "written")
                  .agg(F.array_sort(F.collect_list(F.struct("part", "path"))).alias("parts"))
                  .groupBy("table_name", "side").agg(F.max_by("parts", "written").alias("parts")))
        return {(r["table_name"], r["side"]): tuple(p["path"] for p in r["parts"]) for r in newest.collect()}

    def record(self, run_id: str, copies: dict[tuple[str, str | None], tuple[str, ...]], now: datetime) -> None:
        """Put new copies in force, all or none of them."""
        written = time.time_ns()
        self.audit.append_rows(self.spark, "copy", [
            {"run_id": run_id, "store": self.root.rstrip("/"), "series": self.name, "table_name": table, "side": side,
             "part": n, "path": path, "written": written, "logged_at": now}
            for (table, side), paths in copies.items() for n, path in enumerate(paths)])

    def read(self, table: str, side: str | None = None) -> DataFrame:
        """The table in force: a side's copy, or a table that has no sides."""
        paths = self.paths().get((table, side))
        return read_copy(self.spark, paths) if paths else read_table(self.spark, self.root, side_file(table, side) if side else table)
