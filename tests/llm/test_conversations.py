"""Repair of invented conversations against a search through all edits."""

import hashlib
import random
from functools import lru_cache

from cardlens.llm.conversations import conversation_reports, repair, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, at int, edit string, block long"


def cheapest(codes):
    """The least (cost, letters) over every way to edit the rows, by plain recursion from the end."""

    @lru_cache(None)
    def best(i, top, inserts):
        ways = [(0, "")] if i == len(codes) and top in ("", "a") else []
        add = lambda cost, letter, rest: ways.append((cost + rest[0], letter + rest[1]))
        for x in NEXT[top].replace("s", "") if inserts < 3 else "":
            add(2, "I", best(i, x, inserts + 1))
        if i < len(codes):
            add(3, "D", best(i + 1, top, 0))
            for x in NEXT[top] if codes[i] != "-" else "":
                extra = int(codes[i].isupper())
                if x == codes[i].lower():
                    add(extra, "K", best(i + 1, x, 0))
                if x != "s":
                    add(2 + extra, "R", best(i + 1, x, 0))
        return min(ways, default=(1 << 40, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_wherever_the_rows_are_cut():
    rng = random.Random(3)
    for _ in range(400):
        codes = "".join(rng.choices("suaxSUA-", (2, 6, 6, 1, 1, 2, 2, 1), k=rng.randint(1, 12)))
        cuts = sorted(rng.sample(range(1, len(codes)), min(len(codes) - 1, rng.randint(0, 3))))
        blocks = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)])]
        edits = repair(blocks)
        assert [len(x) for x in edits] == [len(x) for x in blocks]
        assert "".join(x for own in edits for pair in own for x in pair[::2]) == cheapest(codes)[1], codes


def test_a_long_conversation_with_two_equal_readings():
    edits = repair(["u" * 3000] * 3)
    letters = "".join(x for own in edits for pair in own for x in pair[::2])
    assert letters == "KR" * 4500


def test_reports_of_odd_conversations(spark):
    # Invented chat turns with every fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 3, "assistant", "cut of"), (2, None, "user", " \n"),
        (3, 5, None, "Who speaks?"), (3, 6, "assistant", None),
        (None, 1, "user", "No number."), (None, 2, "assistant", "None."),
    ]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA)
    repaired = repair_conversations(docs)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {tuple(x) for x in conversation_reports(repaired).collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi.")),
        (2, 2, 1, 1, 1, 2, 7, "DKDK", digest("user:Same.", "assistant:cut of")),
        (3, 0, 1, 0, 0, 1, 6, "DD", digest()),
        (None, 0, 0, 0, 0, 0, 0, "KK", digest("user:No number.", "assistant:None.")),
    }
    kept = {(x.conv_id, x.role, x.text) for x in repaired.where("edit != 'D'").collect()}
    assert (2, "assistant", "cut of") in kept and len(kept) == 7
    assert conversation_reports(repair_conversations(docs.limit(0))).count() == 0
