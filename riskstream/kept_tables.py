"""Tables that jobs keep up to date by replacing some of their parts as a whole.

A part is what has one value in the part column: a day, or a bucket of keys. Each write makes a
new folder with the parts that it replaces. Readers take every part from the newest complete
write that has it, so the other parts keep their files. A write counts once Spark has marked its
folder as complete: readers see all of it or nothing, also when a job ends in the middle.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bucket(keys: list[str], buckets: int) -> Column:
    """The part that a row with these keys belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class KeptTable:
    """A table in a folder, written by one job at a time.

    `part` names a column of integers or dates without nulls. A part that has rows can get others, but never none.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.schema = spark.createDataFrame([], schema).schema
        self._written: list[int] = []

    def read(self, parts: list | None = None) -> DataFrame:
        """All rows as they are now, or those of some parts."""
        newest = self._newest()
        wanted = newest.values() if parts is None else [newest[x] for x in map(str, parts) if x in newest]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*wanted).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Write all rows of some parts in place of those that the parts had."""
        number = max([0, *self._writes()]) + 1
        rows = rows.select(*self.schema.names).hint("rebalance", self.part)
        rows.write.partitionBy(self.part).parquet(f"{self.path}/write={number}")
        self._written.append(number)
        self._forget()

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that `changes` has rows of by `merge(stored rows, changes)`.

        A job that ends before it has noted its progress applies the same changes again, so
        `merge` must give the same for changes that are already in.
        """
        changes = changes.persist()
        try:
            parts = [x[0] for x in changes.select(self.part).distinct().collect()]
            if parts:
                self.replace(merge(self.read(parts), changes))
        finally:
            changes.unpersist()

    def _list(self, path: str) -> list[str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []

    def _writes(self) -> list[int]:
        return sorted(int(x[6:]) for x in self._list(self.path) if re.fullmatch(r"write=\d+", x))

    def _parts(self, number: int) -> list[str]:
        names = self._list(f"{self.path}/write={number}")
        start = f"{self.part}="
        return [x[len(start) :] for x in names if x.startswith(start)] if "_SUCCESS" in names else []

    def _newest(self) -> dict[str, str]:
        return {part: f"{self.path}/write={n}/{self.part}={part}" for n in self._writes() for part in self._parts(n)}

    def _forget(self) -> None:
        """Delete writes of this object of which nothing is left in the table, but for the last two."""
        used = {x.split("/")[-2] for x in self._newest().values()}
        for number in self._written[:-2]:
            if f"write={number}" not in used:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/write={number}")
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                self._written.remove(number)


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key, the row that is last in an order."""
    rest = [x for x in rows.columns if x not in keys]
    found = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("row"))
    return found.select(*keys, "row.*")


def keep_newest(table: KeptTable, changes: DataFrame, keys: list[str], order: list[str]) -> None:
    """Put rows into a table that has the last one for each key. The sequence of calls doesn't matter, nor do repeated ones."""
    table.update(newest(changes, keys, order), lambda stored, new: newest(stored.unionByName(new), keys, order))
