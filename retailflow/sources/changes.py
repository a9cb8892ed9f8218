"""Tables that grow by loads: each load stores only the rows that it changed, and readers take
the latest row of every key. So updating a few rows of a huge table writes a few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.session import fresh_folder
from retailflow.sources.fs import child_folders, completed_attempt, new_attempt

_LOAD = "__load"
_REMOVED = "__removed"


def gone(keys: DataFrame) -> DataFrame:
    """Changes that remove the rows with these keys."""
    return keys.withColumn(_REMOVED, F.lit(True))


def stored_keys(keys: DataFrame) -> DataFrame:
    """The same keys, written first: Spark then knows how few they are, and a join with them need
    not shuffle the other table."""
    folder = fresh_folder(keys.sparkSession, "keys")
    keys.write.parquet(folder)
    return keys.sparkSession.read.parquet(folder)


class ChangeTable:
    """The table at ``path`` whose rows ``key`` names. Loads have names that sort in the order
    of their loading. Nothing is rewritten or deleted."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _complete(self, kind: str) -> dict[str, str]:
        """Name and folder of what was written completely, in order."""
        found = {path.rsplit("=", 1)[1]: completed_attempt(self.spark, path)
                 for path in child_folders(self.spark, self.path, f"{kind}=")}
        return {name: path for name, path in found.items() if path}

    def write(self, load: str, changes: DataFrame) -> DataFrame:
        """Store the load's changes (new rows, rows that replace others, and ``gone`` ones), one
        row for each key, and return them. A load that is complete is not written again."""
        done = self._complete("load").get(load)
        if done is None:
            if _REMOVED not in changes.columns:
                changes = changes.withColumn(_REMOVED, F.lit(False))
            done = new_attempt(f"{self.path}/load={load}")
            changes.withColumns({_LOAD: F.lit(load), _REMOVED: F.coalesce(_REMOVED, F.lit(False))}).write.parquet(done)
        return self.spark.read.parquet(done).drop(_LOAD, _REMOVED)

    def _latest(self, before: str | None = None) -> DataFrame | None:
        bases = {name: path for name, path in self._complete("base").items() if before is None or name < before}
        base = max(bases, default="")
        loads = [path for name, path in self._complete("load").items() if name > base and (before is None or name < before)]
        paths = ([bases[base]] if base else []) + loads
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        if len(paths) > 1:
            # Most rows never change, so only those with several versions are compared. The latest
            # of several is never in the first folder, which usually has most of the rows.
            later = self.spark.read.schema(rows.schema).parquet(*paths[1:])
            changed = stored_keys(rows.groupBy(self.key).count().filter("count > 1").select(self.key))
            newest = Window.partitionBy(self.key).orderBy(F.desc(_LOAD))
            latest = (later.join(changed, self.key, "left_semi").withColumn("__n", F.row_number().over(newest))
                      .filter("__n = 1").drop("__n"))
            rows = rows.join(changed, self.key, "left_anti").unionByName(latest)
        return rows.filter(~F.col(_REMOVED))

    def read(self, before: str | None = None) -> DataFrame | None:
        """The current rows, or those before the load ``before``; None before the first load."""
        rows = self._latest(before)
        return None if rows is None else rows.drop(_LOAD, _REMOVED)

    def fold(self) -> None:
        """Store the current rows as a base, so that readers need not merge the loads before it."""
        loads = self._complete("load")
        if loads and (last := max(loads)) not in self._complete("base"):
            self._latest().withColumn(_LOAD, F.lit(last)).write.parquet(new_attempt(f"{self.path}/base={last}"))
