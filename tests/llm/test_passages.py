"""Removal of repeated passages against a comparison of all windows."""

import random

from cardlens.llm.passages import repeated_passages, without_repeated_passages
from tests.llm.corpora import documents, sentence, texts, words_of


def expected(rows, window):
    """(id, words, words removed, text left) of each row, by looking every window up in all earlier documents."""
    first = {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - window + 1 if i is not None else 0):
            run = tuple(w[k : k + window])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, text, *_ in rows:
        w = words_of(text)
        covered = {j for k in range(len(w) - window + 1 if i is not None else 0) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        out.append((i, len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered)))
    return sorted(out, key=str)


def mixed_passages():
    """Texts made of a few passages in many orders and lengths, so that they share parts of each other's passages."""
    rng = random.Random(5)
    passages = [sentence(rng, 120).split(" ") for _ in range(4)] + [["again"] * 90, "a b c".split() * 40]
    cut = lambda p: p[(a := rng.randrange(60)) : a + rng.randint(30, 90)]
    return [(i, "\n".join(" ".join(cut(rng.choice(passages))) for _ in range(rng.randint(1, 4))), "s") for i in range(60)]


def test_words_left_equal_those_of_a_full_comparison(spark):
    for rows in ([(i, x, "s") for i, x in enumerate(texts())], mixed_passages()):
        for window in (50, 7):
            got = without_repeated_passages(documents(spark, rows), window).collect()
            assert sorted(map(tuple, got), key=str) == expected(rows, window)


def test_repeated_ids_rows_without_id_and_empty_tables(spark):
    rng = random.Random(6)
    x, y = sentence(rng, 60), sentence(rng, 60)
    rows = [(7, x, "s"), (7, x, "s"), (7, y, "s"), (None, x, "s"), (8, f"{y} end", "s"), (5, y.upper(), "s"), (9, None, "s"), (None, None, None)]
    got = without_repeated_passages(documents(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 50)
    spans = repeated_passages(documents(spark, rows)).collect()
    assert [(r.doc_id, r.spans[0]["first"], max(x.end for x in r.spans)) for r in spans] == [(8, 0, 60)]
    assert without_repeated_passages(documents(spark, [])).count() == 0
