"""Quality rules against a direct count, and the verdicts on hosts."""

from collections import Counter

from cardlens.llm import quality
from tests.llm.corpora import documents, sentence, texts, words_of


def measures(text):
    w, rows = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(rows) - len(set(rows)), len(repeated)


def test_measures_equal_a_direct_count(spark):
    own = [*texts(), "a b c a b c a b c", "x x x x", "a b c d a b c", "#tag\n#tag\n \n \n#tag $5 |<>|"]
    got = quality.measure(documents(spark, [(i, x, "s") for i, x in enumerate(own)])).collect()
    assert {x.row.doc_id: tuple(x[m] for m in quality.MEASURES) for x in got} == {i: measures(x) for i, x in enumerate(own)}


def test_a_bad_host_goes_and_a_small_one_gets_the_benefit_of_the_doubt(spark):
    import random

    rng = random.Random(5)
    good = [sentence(rng, 90) for _ in range(140)]
    rows = [(i, x, f"good{i % 4}") for i, x in enumerate(good[:120])]
    rows += [(200 + i, "too short", "bad") for i in range(60)] + [(300 + i, x, "bad") for i, x in enumerate(good[120:125])]
    rows += [(400, "too short", "small"), (401, good[130], "small"), (402, good[131], None), (403, None, None)]
    docs = documents(spark, rows)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {*range(120), 401, 402}
    assert quality.keep_good(documents(spark, [])).count() == 0
