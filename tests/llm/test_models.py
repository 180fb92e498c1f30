"""Backoff scores, nearest vectors and packing against direct calculations."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm import katz, nearest, packing
from cardlens.llm.tokens import load_tokenizer, tokenizer_path
from tests.llm.corpora import documents, lower, texts, words_of


def test_scores_equal_a_direct_calculation_and_add_up_to_one(spark):
    tokens = {i: [*words_of(lower(x)), "\n"] for i, x in enumerate(texts())}
    held = {i for i in tokens if i % 4 == 1}
    one, two = Counter(), Counter()
    for i, t in tokens.items():
        if i not in held:
            one.update(t)
            two.update(zip([" ", *t], t))
    size, n = sum(one.values()) + len(one) + 1, Counter(two.values())
    common, share = 6 * n[6] / n[1], {}
    for r in range(1, 6):
        x = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common < 1 else 1
        share[r] = x if 0 < x < 1 else 1 - 0.5 / r
    single = lambda w: (one[w] + 1) / size
    total, kept, covered = Counter(), Counter(), Counter()
    for (h, w), c in two.items():
        total[h] += c
        kept[h] += c * share.get(c, 1)
        covered[h] += single(w)

    def chance(h, w):
        if h not in total:
            return single(w)
        all_of_h = total[h] + (kept[h] >= total[h])
        c = two[h, w]
        return c * share.get(c, 1) / all_of_h if c else (1 - kept[h] / all_of_h) / (1 - covered[h]) * single(w)

    for h in ("the", " ", "and"):
        assert sum(chance(h, w) for w in one) + chance(h, "never seen") == pytest.approx(1)
    got = {x.doc_id: x for x in katz.score_documents(documents(spark), F.col("doc_id") % 4 == 1, block_tokens=2000).collect()}
    for i, t in tokens.items():
        x = got[i]
        assert (x.held_out, x.n_tokens, x.n_known, x.train_tokens) == (i in held, len(t), sum(one[w] > 0 for w in t), sum(one.values()))
        assert x.base_score == pytest.approx(sum(math.log10(single(w)) for w in t))
        assert x.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([" ", *t], t)))
    assert katz.score_documents(documents(spark, []), F.lit(False)).count() == 0
    assert katz.score_documents(documents(spark, [(None, None, None)]), F.lit(None).cast("boolean"), order=3).first().doc_id is None


def test_nearest_vectors_are_nearly_all_found(spark):
    draw = np.random.default_rng(3)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(draw.standard_normal((900, 16)))}
    vectors |= {900 + i: vectors[0] for i in range(20)}
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [None, *[1.0] * 15]), (2030, [math.nan] * 16), (2040, [math.inf] * 16), (None, [1.0] * 16), (2050, [1.0, 2.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    found = {}
    for x in nearest.nearest(frame, F.col("id") % 10 == 0, block=300, queries=40).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    unit, hits = matrix / np.linalg.norm(matrix, axis=1)[:, None], 0
    for q in range(0, 920, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((ids, -score))[:5]
        hits += len({*ids[best].tolist()} & {i for i, _ in found[q]})
        assert all(s == pytest.approx(score[i]) for i, s in found[q])
    assert hits >= 0.95 * 92 * 5 and set(found) == set(range(0, 920, 10))
    assert [i for i, _ in found[0]] == [900, 901, 902, 903, 904]
    assert nearest.nearest(frame.where("vec_id < 3"), F.col("id") == 0).count() == 2 and nearest.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_very_small_and_large_vectors_are_found(spark):
    # Made-up vectors whose squares are too small or too large for a double.
    rows = [(0, [1e-200, 2e-200]), (1, [5e-324, 1e-323]), (2, [1e200, 2e200]), (3, [1.0, -2.0]), (4, [3.0, 0.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, k=4)
    got = found.orderBy("rank").collect()
    assert [x.vec_id for x in got] == [1, 2, 4, 3]
    assert [x.score for x in got] == pytest.approx([1, 1, 1 / math.sqrt(5), -0.6])


def test_missing_ids_leave_large_ones_exact(spark):
    large = 2**53 + 1
    docs = documents(spark).select(F.when(F.col("doc_id") % 2 == 0, F.col("doc_id") + large).alias("doc_id"), "text")
    got = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    assert {x.doc_id for x in got.collect()} == {x.doc_id for x in docs.collect()}


def test_few_sequences_are_used():
    lengths = np.random.default_rng(4).integers(1, 400, 5000)
    for rule in ("norm", "dot"):
        bins, _ = packing.best_fit(lengths, 1024, 1024, 1024.0**2, rule)
        assert len(np.unique(bins)) <= 1.01 * math.ceil(lengths.sum() / 1024)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_bins_keep_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 600)
    bins, offsets = packing.best_fit(lengths, 100, 3, 6000.0 + 4000, rule)
    for b in np.unique(bins):
        own = np.sort(offsets[bins == b]), lengths[bins == b][np.argsort(offsets[bins == b])]
        assert own[1].sum() <= 100 and len(own[1]) <= 3 and (own[1] ** 2).sum() <= 10_000
        assert own[0].tolist() == (np.cumsum(own[1]) - own[1]).tolist()
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), 100, 3, 1e9, rule)


def test_documents_are_packed_whole(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = {i: [*load_tokenizer(path).encode(x or "", add_special_tokens=False).ids, 2] for i, x in enumerate(texts())}
    rows = packing.pack_documents(documents(spark), path, tokens=256, pool=20).collect()
    for i, own in ids.items():
        pieces = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.piece)
        assert sum(x.length for x in pieces) == len(own) and all(x.length == 256 for x in pieces[1:])
        assert all(x.ids_crc32 == zlib.crc32(np.array(own[x.start : x.start + x.length], "<u4").tobytes()) for x in pieces)
    places = {}
    for x in rows:
        places.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack_documents(documents(spark, []), path).count() == 0
