"""A stored table with one current row per key, brought up to date batch by batch.

Each batch adds a part of its own, and the row of a key is the one with the greatest order value in
any part. So batches may come in any order and more than once, and nothing is rewritten for a few new
rows. Once there are `FOLD` parts they are folded into one, dealt out by key, which keeps a read to a
bounded number of parts however many batches there were.

Which parts make up the table is entered last, as a numbered entry: a batch that fails half-way leaves
the table as it was, and readers always see whole batches. One writer at a time may bring batches; a
second one fails on the entry that the first has made.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts of a table that a read has to merge at most.
FOLD = 16


@dataclass(frozen=True)
class KeyedTable:
    """The table at `path`: `columns` with the key columns `keys` and the column `order` that decides which row is current.

    Order values are not null. Rows with equal keys and order values should be equal.
    """

    path: str
    columns: StructType
    keys: tuple[str, ...]
    order: str

    def _entries(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema("number long, parts array<string>").parquet(f"{self.path}/entries")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return None

    def parts(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The number of the latest entry (0 before the first) and the parts that it names."""
        entries = self._entries(spark)
        if entries is None:
            return 0, []
        latest = max(int(f.split("/number=")[1].split("/")[0]) for f in entries.inputFiles())
        return latest, list(entries.where(F.col("number") == latest).first()["parts"])  # reads that entry's file alone

    def _read(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.columns)
        return spark.read.schema(self.columns).parquet(*[f"{self.path}/parts/{p}" for p in parts])

    def _current(self, rows: DataFrame) -> DataFrame:
        """The row with the greatest order value of each key; NULL is a key like others."""
        rest = [c for c in self.columns.names if c not in self.keys]
        latest = F.max_by(F.struct(*rest), F.col(self.order)).alias("latest")
        return rows.groupBy(*self.keys).agg(latest).select(*[c if c in self.keys else f"latest.{c}" for c in self.columns.names])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._current(self._read(spark, self.parts(spark)[1]))

    def merge(self, rows: DataFrame, one_per_key: bool = False) -> None:
        """Bring in a batch: rows of new keys enter, newer rows replace older ones, others change nothing.

        With `one_per_key` no two rows of the batch share a key, so it is written without being grouped.
        """
        spark = rows.sparkSession
        number, parts = self.parts(spark)
        batch = rows.select(*self.columns.names)
        parts.append(self._write(batch if one_per_key else self._current(batch)))
        if len(parts) >= FOLD:
            parts = [self._write(self._current(self._read(spark, parts)))]
        entry = spark.createDataFrame([(parts,)], "parts array<string>").coalesce(1)
        entry.write.mode("error").parquet(f"{self.path}/entries/number={number + 1}")

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{part}")
        return part
