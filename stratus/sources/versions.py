"""Stored tables whose parts are replaced together, version by version.

A table is a set of parts, such as the run dates of silver or the months of staging. New rows are
written beside the old ones, into a folder of their own, where no reader looks yet. One small file
then records which parts these rows replace, and from that moment every reader finds them. So:

- a job that stops at any point leaves the version before it in force and readable;
- several tables change at once, or not at all;
- a part can become empty, which overwriting a folder with no rows can't express;
- earlier versions stay readable, and one of them can be brought back.

There is one writer at a time, as with a daily load or a stream. Nothing is deleted here: folders of
versions that nobody needs any more can be cleared by age.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One row per table and part that a version replaces, with the folder of the part's rows.
LOG = "name string, part string, write string, version int"

#: The part of tables that are replaced as a whole.
WHOLE = "all"

_GONE = "none"


def few_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table of a few rows in one partition, made without starting Python workers."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


@dataclass(frozen=True)
class Versions:
    """The versioned tables under ``root``, on any Hadoop file system."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/versions"

    def parts(self, spark: SparkSession, version: int | None = None) -> dict[tuple[str, str], str]:
        """Where the rows of every (table, part) lie, now or as of a version: one entry per part."""
        if not path_exists(spark, self.log):
            return {}
        log = spark.read.schema(LOG).parquet(self.log)
        if version is not None:
            log = log.where(F.col("version") <= version)
        newest = log.groupBy("name", "part").agg(F.max_by("write", F.struct("version", "write")).alias("write"))
        return {(r.name, r.part): r.write for r in newest.collect() if r.write != _GONE}

    def newest(self, spark: SparkSession) -> int:
        """The number of the version in force, 0 before the first."""
        if not path_exists(spark, self.log):
            return 0
        return spark.read.schema(LOG).parquet(self.log).agg(F.max("version")).first()[0] or 0

    def relation(self, table: str, version: int | None = None) -> str:
        """SQL text of a table's rows, in the newest version at each read, or in a given one.

        The entries are one a part, such as a run date, and few enough to be sent to every task.
        """
        upto = "" if version is None else f"AND version <= {int(version)}"
        return f"""(
SELECT /*+ BROADCAST(e) */ d.* EXCEPT (write, part) FROM parquet.`{self.root}/{table}` d LEFT SEMI JOIN (
  SELECT part, max_by(write, struct(version, write)) AS write FROM parquet.`{self.log}`
  WHERE name = '{table}' {upto} GROUP BY part
) e ON d.write = e.write AND d.part = e.part)"""

    def read(self, spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
        return spark.sql(f"SELECT * FROM {self.relation(table, version)}")

    def write(self, rows: DataFrame, table: str, part: Column | str | None = None, gather: bool = True) -> str:
        """Store rows out of sight until they are committed; returns the name of their folder.

        ``part`` says which part a row belongs to, by default the whole table. Rows of one part come
        together in few files, and files hold several small parts. Without ``gather`` rows are written in
        the files and order they are read in, which moves none: for a whole history that is stored already.
        """
        key = F.col(part) if isinstance(part, str) else F.lit(WHOLE) if part is None else part
        keyed = rows.withColumn("part", F.coalesce(key.cast("string"), F.lit("")))
        return self._put(keyed.hint("rebalance", "part").sortWithinPartitions("part") if gather else keyed, table)

    def write_files(self, keyed: DataFrame, table: str, group: Column, files: Mapping[str, int]) -> str:
        """Store rows that name their ``part`` like :meth:`write`, with a number of files for each ``group``.

        Files hold rows of one group only. Rows of groups that ``files`` lacks are left out.
        """
        ends = list(accumulate(files.values(), initial=0))
        plan = few_rows(keyed.sparkSession, [(g, first, n) for (g, n), first in zip(files.items(), ends)], "_group string, _first int, _files int")
        place = F.col("_first") + F.pmod(F.xxhash64(*keyed.columns), "_files").cast("int")
        # One row per group, such as a month, so few enough for every task.
        placed = keyed.join(F.broadcast(plan), group == F.col("_group")).select(*keyed.columns, place.alias("_place"))
        dealt = placed.repartitionById(max(1, ends[-1]), F.col("_place")).drop("_place")
        return self._put(dealt.sortWithinPartitions("part"), table)

    def _put(self, keyed: DataFrame, table: str) -> str:
        folder = f"w{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        keyed.write.parquet(f"{self.root}/{table}/write={folder}")
        return folder

    def live_rows(self, spark: SparkSession, table: str) -> DataFrame:
        """All rows of the version in force with their ``part``, the ``file`` that holds them and ``file_size``."""
        current = [(part, write) for (name, part), write in self.parts(spark).items() if name == table]
        entries = few_rows(spark, current, "part string, write string")
        file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size")]
        stored = spark.read.parquet(f"{self.root}/{table}").select("*", *file)
        return stored.join(F.broadcast(entries), ["part", "write"], "left_semi").drop("write")

    def stored(self, spark: SparkSession, table: str, folder: str) -> DataFrame:
        """The rows of one folder, committed or not."""
        return spark.read.parquet(f"{self.root}/{table}/write={folder}").drop("part")

    def stored_parts(self, spark: SparkSession, table: str, folder: str) -> list[str]:
        """The parts that have rows in a folder."""
        return [r.part for r in spark.read.parquet(f"{self.root}/{table}/write={folder}").select("part").distinct().collect()]

    def commit(self, spark: SparkSession, replaced: Mapping[str, tuple[str, Iterable[str]]]) -> int:
        """Put stored rows in force: for every table, the folder and the parts that it replaces.

        A part without rows in the folder becomes empty. Returns the number of the new version.
        """
        return self._record(spark, [(table, part, folder) for table, (folder, parts) in replaced.items() for part in parts])

    def _record(self, spark: SparkSession, entries: list[tuple[str, str, str]]) -> int:
        version = self.newest(spark) + 1
        log = few_rows(spark, sorted(set(entries)), "name string, part string, write string")
        log.write.mode("append").parquet(f"{self.log}/version={version}")
        return version

    def replace(self, rows: DataFrame, table: str, part: Column | str | None = None, parts: Iterable[str] | None = None) -> int:
        """Write and commit one table: ``parts``, or else those that have rows, are replaced."""
        spark = rows.sparkSession
        folder = self.write(rows, table, part)
        if parts is None:
            parts = [WHOLE] if part is None else self.stored_parts(spark, table, folder)
        return self.commit(spark, {table: (folder, parts)})

    def restore(self, spark: SparkSession, version: int) -> int:
        """Bring all tables back to what they were in a version, as a new version."""
        now, then = self.parts(spark), self.parts(spark, version)
        return self._record(spark, [(*key, then.get(key, _GONE)) for key in now.keys() | then.keys() if now.get(key) != then.get(key)])
