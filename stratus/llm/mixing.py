"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-sized blocks.

Blocks of equally many words go, one by one, to the source with the highest quotient (its target
over 1, 3, 5, ...). A source that may be repeated no further gets all its words that often, without
rounding. What a source gets is taken in a seeded order of its documents: whole passes over it, then
the beginning of one more. The order goes shard by shard, so that no task needs a whole source.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.text import word_count
from stratus.settings import checkpoint_root


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` by weight, none above ``most_repeats`` times its size; the excess is reshared."""
    result, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        per_weight = (total - sum(result)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            result[i] = float(most_repeats * sizes[i]) if full else per_weight * weights[i]
        open_ = open_ - full if full else set()
    return result


def apportion(votes: Sequence[float], most: Sequence[int], seats: int) -> list[int]:
    """Give ``seats`` to the highest quotients votes / (1, 3, 5, ...); none gets above its ``most``.

    Quotients so high that there are seats for all of them are counted at once; only the last seats,
    about as many as there are votes, are handed out one by one.
    """
    given = [0] * len(votes)
    if 2 * seats > len(votes) and sum(votes) > 0:
        high = sum(votes) / (2 * seats - len(votes))
        given = [min(m, int((v / high + 1) / 2)) for v, m in zip(votes, most, strict=True)]
        seats -= sum(given)
    queue = [(-v / (2 * given[i] + 1), i) for i, v in enumerate(votes) if v > 0 and given[i] < most[i]]
    heapq.heapify(queue)
    while seats > 0 and queue:
        i = queue[0][1]
        given[i] += 1
        seats -= 1
        if given[i] < most[i]:
            heapq.heapreplace(queue, (-votes[i] / (2 * given[i] + 1), i))
        else:
            heapq.heappop(queue)
    return given


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 42, blocks: int = 1 << 17, shard_rows: int = 50_000) -> DataFrame:
    """Columns ``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts words. Sources in code-point order, NULL last, take ``weights`` in turn.
    ``taken`` is how many words of the document the mix takes, repeats counted: at most
    ``most_repeats`` times its size, and none where the text is NULL, empty or blank. Equal input
    gives an equal mix, however it is partitioned. There are at least ``blocks`` blocks, and more
    where a source's target would be under 64 of them. The driver sees one row per source.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    shards = min(4096, sized.count() // shard_rows + 1)
    sized = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))
    summed = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    rows = summed.groupBy("source").agg(F.sum("words").alias("words")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in rows]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], sum(sizes), most_repeats)
    most = [most_repeats * n for n in sizes]
    votes = [0.0 if aim >= m else aim for aim, m in zip(aims, most, strict=True)]
    block = max(1, int(min(sum(sizes) / blocks, min((v for v in votes if v > 0), default=0) / 64)))
    given = apportion(votes, [-(-m // block) for m in most], round(sum(votes) / block))
    quotas = [min(m, n * block) if v > 0 else m if aim > 0 else 0 for m, n, v, aim in zip(most, given, votes, aims, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r.words, aim, quota) for r, aim, quota in zip(rows, aims, quotas, strict=True)],
        "of_source string, source_size long, target double, quota long",
    )
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("shard")) - F.col("words")
    starts = summed.select(F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), earlier.alias("start"))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", F.lit("order")), "doc_id", "size")
    laid = sized.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = laid.join(starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.expr("quota % greatest(source_size, 1) - start - before")))
    taken = F.expr("quota div greatest(source_size, 1)") * F.col("size") + rest
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
