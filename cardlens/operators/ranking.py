"""Global row positions over a total order, computed in parallel.

A window without PARTITION BY (``row_number() over (order by ...)``) moves every row into
one partition. Here the rows are range-partitioned on the order instead (Spark samples the
keys, so a hot leading key still spreads as long as the order ends in an id), sorted within
each partition and numbered locally with ``monotonically_increasing_id`` (record index in
the low 33 bits). The range-partitioned frame is persisted so that the per-partition
counts and the numbered rows come from one and the same shuffle: range bounds are sampled
per execution, and two executions could disagree on which partition a row lands in. A
lost cached block is rebuilt through the same shuffle dependency, so it keeps its
partition. The counts, one row per partition, give each partition's offset, which is
broadcast back.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.numeric import _int_div
from cardlens.operators.lineage import cut_lineage
from cardlens.session import ship_package

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions")), 1)


def global_positions(
    df: DataFrame, order: list[Column], name: str = "position", num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Return ``(frame with name = 1-based position in order, row count)``.

    ``order`` should end in a column that makes it total (an id); rows equal in every order
    column get consecutive positions in an unspecified order.
    """
    spark = df.sparkSession
    n = _partitions(df, num_partitions)
    parts = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        parts.withColumn("_gp_part", F.spark_partition_id())
        .withColumn("_gp_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # One small row per partition comes back to the driver.
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_gp_part").count().collect())
    offsets, running = [], 0
    for part, c in counts:
        offsets.append((int(part), running))
        running += int(c)
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_gp_part int, _gp_offset long")
    out = tagged.join(F.broadcast(off_df), "_gp_part").withColumn(
        name, (F.col("_gp_offset") + F.col("_gp_local") + F.lit(1)).cast("long")
    )
    return out.drop("_gp_part", "_gp_local", "_gp_offset"), running


def with_global_position(
    df: DataFrame, order: list[Column], name: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole frame."""
    return global_positions(df, order, name, num_partitions)[0]


def running_totals(groups: DataFrame, order: str, counts: list[str]) -> tuple[DataFrame, list[int]]:
    """Add ``before_<c>`` for each count column, its sum over the groups earlier in ``order``; also the totals.

    ``groups`` has one row per value of ``order``, so no range of it is much larger than another.
    """
    parts = groups.repartitionByRange(_partitions(groups, None), order).withColumn("_part", F.spark_partition_id())
    parts = cut_lineage(parts)  # range bounds are sampled anew by each execution
    sums = parts.groupBy("_part").agg(*[F.sum(c) for c in counts]).collect()  # one row per partition
    offsets, running = [], [0] * len(counts)
    for part, *own in sorted(sums):
        offsets.append((part, *running))
        running = [total + (x or 0) for total, x in zip(running, own)]
    schema = "_part int, " + ", ".join(f"_offset_{c} long" for c in counts)
    earlier = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.join(F.broadcast(groups.sparkSession.createDataFrame(offsets, schema)), "_part")
    before = {f"before_{c}": F.col(f"_offset_{c}") + F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in counts}
    return placed.withColumns(before).drop("_part", *[f"_offset_{c}" for c in counts]), running


def numbered(df: DataFrame) -> DataFrame:
    """Store ``df`` with a number ``_row`` for each row, so that repeated rows have an order too."""
    return cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))


def first_above(n: int, share: float) -> int:
    """The first place (from 0) among ``n`` rows whose position, divided by ``n``, is above ``share`` (below 1)."""
    place = max(int(n * share) - 2, 0)
    while n and (place + 1) / n <= share:
        place += 1
    return place


def at_or_after(rows: DataFrame, order: list[str], places: list[int]) -> list[Column]:
    """For each place (from 0) in ascending ``order``, NULLs first, a condition that holds for the row there and all later ones.

    No row is sorted. Rows are counted by the first column; then those that share the value found are counted by the next
    column, and so on until one row is left. ``order`` must end in a column that tells all rows apart and hold no NaN. A
    place beyond the last row gives a condition that never holds.
    """

    def literal(key: tuple) -> Column:
        typed = [F.lit(None if v is None else str(v)).cast(rows.schema[c].dataType).alias(c) for c, v in zip(order, key)]
        return F.struct(*typed)

    # Per place: the values that its row is known to have, and its place among the rows that share them.
    known: dict[int, tuple[tuple, int]] = {place: ((), place) for place in places}
    single = set()  # places whose values no other row has
    for depth in range(len(order)):
        unsure = {place: found for place, found in known.items() if place not in single}
        if not unsure:
            break
        among, starts = rows, {(): 0}
        if depth:
            shared = F.struct(*order[:depth])
            among = rows.where(reduce(or_, [shared.eqNullSafe(literal(key)) for key in {key for key, _ in unsure.values()}]))
        counts = among.groupBy(F.struct(*order[: depth + 1]).alias("key")).agg(F.count(F.lit(1)).alias("c"))
        counts, _ = running_totals(counts, "key", ["c"])
        if depth:
            by_shared = counts.groupBy(F.struct(*[F.col(f"key.{c}") for c in order[:depth]]))
            starts = {tuple(r[0]): r[1] for r in by_shared.agg(F.min("before_c")).collect()}  # one row per place at most
        wanted = {place: starts[key] + left for place, (key, left) in unsure.items()}
        holds = [(F.col("before_c") <= w) & (F.col("before_c") + F.col("c") > w) for w in wanted.values()]
        groups = counts.where(reduce(or_, holds)).select("key", "before_c", "c").collect()  # one row per place at most
        for place, want in wanted.items():
            group = next((g for g in groups if g.before_c <= want < g.before_c + g.c), None)
            if group is None:
                del known[place]
                continue
            known[place] = (tuple(group.key), want - group.before_c)
            if group.c == 1:
                single.add(place)
    return [F.struct(*order[: len(known[p][0])]) >= literal(known[p][0]) if p in known else F.lit(False) for p in places]


def ntile_by_position(position: Column, n: int, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based position among ``n`` rows: sizes differ by at most one,
    larger groups first."""
    q, r = divmod(int(n), int(buckets))
    pos = position.cast("long")
    big = r * (q + 1)
    first = _int_div(pos - 1, F.lit(q + 1)) + 1
    if q == 0:
        return first.cast("int")
    rest = F.lit(r) + _int_div(pos - 1 - F.lit(big), F.lit(q)) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def shuffled(number: Column, n: int, *seed: Column) -> Column:
    """``number`` (from 0, below ``n``) mapped one to one onto the same range, at random for each value of ``seed``."""
    ship_package(SparkSession.active())

    def places(numbers: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series(shuffled_numbers(numbers.to_numpy(), n, keys.to_numpy()))

    return F.pandas_udf(places, "long")(number.cast("long"), F.xxhash64(*seed))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shuffled_numbers(numbers: np.ndarray, n: int, key: np.ndarray, back: bool = False, rounds: int = 48) -> np.ndarray:
    """``shuffled`` for arrays, ``key`` being the hash of the seed; ``back`` gives the numbers that are mapped to ``numbers``.

    Each round pairs every number with the one that adds up to a random number, and swaps the two if a hash of the larger
    says so ("swap or not"). No row needs to know another one.
    """
    x, key = numbers.astype(np.int64), np.atleast_1d(key).astype(np.int64).view(np.uint64)
    for i in reversed(range(rounds)) if back else range(rounds):
        own = _mixed(_mixed(key + np.uint64(i + 1)) ^ key)
        other = ((own >> np.uint64(1)) % np.uint64(n)).astype(np.int64) - x
        other += (other < 0) * np.int64(n)
        swap = _mixed(np.maximum(x, other).view(np.uint64) ^ own) >> np.uint64(63)
        x += (other - x) * swap.view(np.int64)
    return x
