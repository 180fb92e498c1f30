import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators.grouped_metrics import grouped_average_precision
from cardlens.operators.ranking import at_or_after, first_above, global_positions, ntile_by_position, numbered
from cardlens.operators.sequence import with_neighbor


def brute_auc(rows):
    pos = [s for s, y, _ in rows if y == 1]
    neg = [s for s, y, _ in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    P = sum(y for _, y, _ in rows)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for s, _, _ in rows}, reverse=True):
        sel = [y for s, y, _ in rows if s >= t]
        tp = sum(sel)
        recall = tp / P
        ap += (recall - prev_recall) * (tp / len(sel))
        prev_recall = recall
    return ap


def skewed_rows(n=500, seed=7):
    rnd = random.Random(seed)
    # Made-up scores with heavy ties: a third of the rows share one score.
    rows = []
    for i in range(n):
        s = 0.5 if i % 3 == 0 else round(rnd.random(), 2)
        rows.append((s, 1 if rnd.random() < 0.2 + 0.3 * s else 0, i))
    return rows


def test_positions_match_row_number_under_a_hot_key(spark):
    rows = [(1 if i % 3 else 7, i % 11, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v int, id int")
    ranked, n = global_positions(df, [F.col("k").asc(), F.col("v").desc(), F.col("id").asc()], "pos", num_partitions=6)
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("k").asc(), F.col("v").desc(), F.col("id").asc())))
    j = ranked.join(ref, "id")
    assert n == 2000 and j.filter(F.col("pos") != F.col("rn")).count() == 0


def test_ntile_closed_form(spark):
    for n in [1, 2, 3, 5, 10, 11, 101]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        got = df.select(ntile_by_position(F.col("pos"), n, 4).alias("t"), F.ntile(4).over(Window.orderBy("pos")).alias("r"))
        assert got.filter(F.col("t") != F.col("r")).count() == 0, n


def test_grouped_ap_matches_single_group(spark):
    rows = skewed_rows(300, 3)
    df = spark.createDataFrame([(g, s, y, i) for g in range(3) for s, y, i in rows], "g long, s double, y int, i int")
    P = sum(y for _, y, _ in rows)
    out = {r.g: r.ap for r in grouped_average_precision(df, "g", "s", "y", len(rows), P).collect()}
    assert len(out) == 3 and all(abs(v - brute_ap(rows)) < 1e-12 for v in out.values())


@pytest.mark.parametrize("later", [True, False], ids=["next", "previous"])
def test_neighbor_matches_a_window_per_key(spark, later):
    rnd = random.Random(1)
    # Made-up users: user 0 holds half of all rows, some rows have no user, some no time and some no value.
    rows = [
        (0 if i % 2 else rnd.choice([None, *range(1, 20)]), rnd.choice([None, *range(50)]), i, None if i % 7 == 0 else i)
        for i in range(1500)
    ]
    df = spark.createDataFrame(rows, "u int, t int, id int, v int")
    got = with_neighbor(df, "u", ["t", "id"], ["t", "v"], later=later, prefix="n_", span=F.expr("t div 6"))
    w = Window.partitionBy("u").orderBy("t", "id")
    step = F.lead if later else F.lag
    want = df.select("*", step("t").over(w).alias("n_t"), step("v").over(w).alias("n_v"))
    assert got.columns == want.columns
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)


def test_neighbor_of_an_empty_table(spark):
    df = spark.createDataFrame([], "u int, t timestamp_ntz, id int")
    assert with_neighbor(df, "u", ["t", "id"], ["id"]).collect() == []


def test_places_found_from_counts_match_a_full_sort(spark):
    rnd = random.Random(3)
    # Made-up rows: a third share one score, times and ids repeat, and some are missing.
    rows = [(0.5 if i % 3 == 0 else rnd.random(), rnd.choice([None, 1, 2, 3]), rnd.choice([None, 1, 2])) for i in range(400)]
    stored = numbered(spark.createDataFrame(rows, "s double, t int, id int"))
    order = ["s", "t", "id", "_row"]
    ranked = sorted(stored.collect(), key=lambda r: tuple((r[c] is not None, r[c] or 0) for c in order))
    places = [0, 7, 150, 151, 260, 399, 400]
    for place, after in zip(places, at_or_after(stored, order, places)):
        assert {r._row for r in stored.where(after).collect()} == {r._row for r in ranked[place:]}


def test_first_place_above_a_share():
    for n in range(1, 300):
        for share in (0.8, 0.9, 0.95, 0.99, 1 - 0.1, 1 - 0.3):
            assert first_above(n, share) == next(p for p in range(n) if (p + 1) / n > share)
