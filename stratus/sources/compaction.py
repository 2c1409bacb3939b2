"""Merging the small files that many small writes leave in a versioned table.

A run a day leaves at least a file a day, and readers spend their time opening files. Compaction
writes the rows of each group of parts, such as the run dates of a month, into as few files as a
size limit allows, and then puts these in force as a new version. Until then readers use the files
they know, so a stop at any point costs them nothing. Parts stay parts: each can still be replaced
alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stratus.sources.versions import Versions, few_rows

#: So many groups are merged at once at most, which keeps the plan of a very long history small.
GROUPS = 100


def month_of(run_date: Column) -> Column:
    """The calendar month (YYYY-MM) of an ISO date."""
    return F.substring(run_date, 1, 7)


def held_files(spark: SparkSession, store: Versions, table: str, group: Callable[[Column], Column] = month_of) -> DataFrame:
    """Columns ``group, file, share``: the files in which a group's rows lie, and its share of their bytes."""
    rows = store.live_rows(spark, table)
    held = rows.groupBy(group(F.col("part")).alias("group"), "file", "file_size").agg(F.count("*").alias("n"))
    share = F.col("file_size") * F.col("n") / F.sum("n").over(Window.partitionBy("file"))
    return held.select("group", "file", share.alias("share"))


def file_sizes(spark: SparkSession, store: Versions, table: str, group: Callable[[Column], Column] = month_of) -> DataFrame:
    """Columns ``group, files, bytes``: in how many files a group's rows lie, and their share of the sizes."""
    held = held_files(spark, store, table, group)
    return held.groupBy("group").agg(F.count("*").cast("int").alias("files"), F.ceil(F.sum("share")).alias("bytes"))


def _joined(rows: DataFrame, held: Iterable[Row], files: int, most_bytes: int) -> list[DataFrame]:
    """The ``rows`` of a group, dealt out to so many new ``files``.

    Small files are joined whole, each by the task that writes the new file, so no row is shuffled.
    Only where large ones have to be cut are rows dealt by hash.
    """
    held = sorted(held, key=lambda r: r.file)
    if files > 1 and max(r.share for r in held) > most_bytes / 8:
        return [rows.where(F.col("file").isin([r.file for r in held])).repartition(files, F.xxhash64(*rows.columns))]
    total, done, joined = sum(r.share for r in held), 0, [[] for _ in range(files)]
    for r in held:
        joined[min(files - 1, int((done + r.share / 2) * files / total))].append(r.file)
        done += r.share
    return [rows.where(F.col("file").isin(names)).coalesce(1) for names in joined if names]


def compact(
    spark: SparkSession, store: Versions, table: str, most_bytes: int = 128 << 20, group: Callable[[Column], Column] = month_of
) -> DataFrame:
    """Merge the files of every group that has more than files of ``most_bytes`` would need.

    Rows, and what is read of any version, stay as they are. Groups that are compact already are not
    written again. Returns ``group, files_before, files_after`` for all groups. ``most_bytes`` is
    what a file is planned for: some files are slightly larger.
    """
    def measured() -> dict[str, list[Row]]:
        held: dict[str, list[Row]] = {}
        for r in held_files(spark, store, table, group).collect():
            held.setdefault(r.group, []).append(r)
        return held

    def needed(held: list[Row]) -> int:
        return max(1, ceil(sum(r.share for r in held) / most_bytes))

    before = after = measured()
    # Merged rows compress better, so a large group can fit still fewer files when measured again.
    # Every pass lowers the number of files, so this ends.
    while merged := [g for g, held in after.items() if len(held) > needed(held)][:GROUPS]:
        rows, of = store.live_rows(spark, table), group(F.col("part"))
        new = [df for g in merged for df in _joined(rows.where(of == g), after[g], needed(after[g]), most_bytes)]
        # Spark puts a union of single partitions into one task, unless a branch, here without files, has no such form.
        new.append(rows.where(F.col("file") == ""))
        folder = store.write(reduce(DataFrame.unionByName, new).drop("file", "file_size"), table, "part", gather=False)
        parts = store.stored_parts(spark, table, folder)
        store.commit(spark, {table: (folder, parts)})
        after = measured()
    report = [(g, len(held), len(after[g])) for g, held in sorted(before.items())]
    return few_rows(spark, report, "group string, files_before int, files_after int")
