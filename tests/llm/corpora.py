"""Small invented corpora for the tests, with the odd rows that real ones have."""

import random
import re

WORDS = "tion and the of in re ing was ble thon ed er es or ti st en at to nd on is it an ou ea ha he sh wh".split()
SCHEMA = "doc_id long, text string, source string, id string, row int, words string, node long, line int, n long"


def sentence(rng, size):
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 3))) for _ in range(size))


def texts(seed=1):
    """Plain texts, copies and near copies, and odd ones: null, empty, blank, one word, very long, other scripts."""
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    near = []
    for text in plain[:12]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \n\t ", "one", "One  TWO three", "a" * 30_000, sentence(rng, 20_000), "你好 مرحبا \U0001f600\n\néé", "x <|endoftext|> y", "￿ mark", "1² 'S it's"]
    return plain + plain[:9] + near + odd


def documents(spark, rows=None):
    """A table of documents whose other columns have names that the operators use too."""
    rows = [(i, x, f"src{i % 3}") for i, x in enumerate(texts())] if rows is None else rows
    return spark.createDataFrame([(*row, "x", 7, "w", 1, 2, 3) for row in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
