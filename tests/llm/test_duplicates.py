"""Near duplicates and repeated lines against comparisons of all pairs."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cardlens.llm import lines, near_duplicates
from cardlens.llm.components import components
from tests.llm.corpora import documents, lower, sentence, texts, words_of


def shingles(text):
    w = words_of(lower(text))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_those_of_all_pairs(spark):
    sets = dict(enumerate(map(shingles, texts())))
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    want = {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert {x.doc_id: tuple(x)[1:] for x in near_duplicates.near_duplicates(documents(spark)).collect()} == want
    small_blocks = near_duplicates.near_duplicates(documents(spark), block=1)
    assert {x.doc_id: tuple(x)[1:] for x in small_blocks.collect()} == want
    kept = near_duplicates.keep_one_of_each(documents(spark))
    assert kept.columns == documents(spark).columns and {x.doc_id for x in kept.collect()} == {i for i, r in root.items() if i == r}


def test_documents_without_id_and_empty_tables(spark):
    same = "one two three four five six seven"
    got = near_duplicates.near_duplicates(documents(spark, [(None, same, "s"), (3, same, "s"), (None, "other words", "s"), (3, same, "s"), (None, None, None)])).collect()
    assert sorted(map(str, [tuple(x) for x in got])) == sorted(map(str, [(None, 3, 3, False), (3, 3, 3, True), (None, 1, None, True), (3, 3, 3, True), (None, 0, None, True)]))
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_rows_that_share_an_id_lose_no_text(spark):
    rng = random.Random(8)
    first, second, third = (sentence(rng, 60) for _ in range(3))
    rows = [(3, first, "s"), (4, first, "s"), (5, second, "s"), (5, f"{first} more", "s"), (6, f"{third}\n{second}", "s"), (6, first, "s"), (7, third, "s")]
    docs = documents(spark, rows)
    kept = sorted((x.doc_id, x.text) for x in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == sorted((i, text) for i, text, _ in rows if i != 4)
    cleaned = sorted((x.doc_id, x.text) for x in lines.without_repeated_lines(docs).collect())
    assert cleaned == sorted((i, "" if i in (4, 7) else text) for i, text, _ in rows)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (5, 5), (None, 4)], "a long, b long")
    assert {tuple(x) for x in components(links).collect()} == {(i, 10) for i in range(11, 61)} | {(3, 2)}


def test_repeated_lines_equal_those_of_all_pairs(spark):
    seen, want = [], set()
    for i, text in enumerate(texts()):
        for k, line in enumerate((text or "").split("\n")):
            own = set(words_of(line.lower()))
            if len(own) >= 5:
                if any(100 * len(own & x) >= 85 * len(own | x) for x in seen):
                    want.add((i, k))
                seen.append(own)
    got = lines.repeated_lines(documents(spark)).collect()
    assert {(x.doc_id, x.line) for x in got} == want and all((x.first_doc_id, x.first_line) < (x.doc_id, x.line) for x in got)
    kept = {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want) for i, t in enumerate(texts())}
    cleaned = lines.without_repeated_lines(documents(spark))
    assert cleaned.columns == documents(spark).columns and {x.doc_id: x.text for x in cleaned.collect()} == kept


def test_lines_use_no_python_on_the_executors_and_take_empty_tables(spark):
    found = lines.repeated_lines(documents(spark, []))
    assert found.count() == 0 and lines.without_repeated_lines(documents(spark, [(None, None, None)])).count() == 1
    plan = found.where(F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
