"""Removal of repeated lines across a corpus by an exact set-similarity join.

A line is the set of its words. Its words are ordered from rare to frequent, so two similar lines share one of the
first few, the prefix. Lines that share a prefix word are candidates; lengths and positions rule out most of them, and
the Jaccard similarity of the full sets decides. A line goes if an earlier line matches it. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.store import save_table
from cardlens.operators.scalars import with_scalars
from cardlens.sources.tables import table_path

GAP = r"[\x20\x09-\x0D]+"
CELLS = 1 << 21  # word counts are kept in so many cells of one byte, whatever the vocabulary
CHUNK = 1 << 12  # cells that are put in order together
HASH_BITS = 56  # of a word's code; above them is the level of its cell: twice the binary logarithm of its count + 1
SINGLE = 2  # the level of a word that occurs once
FREQUENT = 12  # the level from which a word's lines first meet the earliest of them only
SMALL = 32 << 20  # bytes up to which a list of lines is broadcast


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), GAP), "")


def _cell(code: Column) -> Column:
    return code.bitwiseAND(F.lit(CELLS - 1)).cast("int")


def word_frequency(texts: DataFrame) -> DataFrame:
    """One row: ``frequency``, the level of each cell of the hash space, an array of ``CELLS`` bytes."""
    words = texts.select(F.explode(F.split(F.lower("text"), GAP)).alias("word")).where("word != ''").select(_cell(F.xxhash64("word")).alias("cell"), F.lit(1).alias("n"))
    cells = texts.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"), F.lit(0).alias("n"))
    counts = words.unionByName(cells).groupBy("cell").agg(F.sum("n").alias("count"))
    level = F.floor(2 * F.log2(F.col("count") + 1)).cast("tinyint").alias("level")
    in_order = lambda rows, value: F.transform(F.sort_array(F.collect_list(rows)), lambda x: x[value])
    chunks = counts.groupBy(F.floor(F.col("cell") / CHUNK).alias("chunk")).agg(in_order(F.struct("cell", level), "level").alias("levels"))
    return chunks.agg(F.flatten(in_order(F.struct("chunk", "levels"), "levels")).alias("frequency"))


def _codes(text: Column) -> Column:
    """The line's distinct words as numbers that sort from rare to frequent; needs the column ``frequency``."""
    mask = F.lit((1 << HASH_BITS) - 1)
    level = lambda h: F.coalesce(F.get("frequency", _cell(h)), F.lit(0).cast("tinyint")).cast("long")
    return F.sort_array(F.transform(F.array_distinct(F.transform(_words(text), lambda w: F.xxhash64(w))), lambda h: F.shiftleft(level(h), HASH_BITS).bitwiseOR(h.bitwiseAND(mask))))


def _level(code: Column) -> Column:
    return F.shiftright(code, HASH_BITS)


def _parities(codes: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it: sets differ in as many words as bits, or more."""
    # F.shiftleft takes no column as the number of bits.
    bit = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, code: bits.bitwiseXOR(bit(code)))


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Common words that sets of these sizes need."""
    return F.ceil((a + b) * percent / F.lit(100.0 + percent) - 1e-9)


def _small(rows: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """``rows`` to be broadcast if their counted size shows that they are small; else Spark joins them as it sees fit."""
    return F.broadcast(rows) if (rows.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= SMALL else rows


def _candidates(entries: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets, the second earlier, that their lengths, positions and parities allow to match: the columns a and b.

    At the first word that two sets share, no more can be common than either has left from there on. The sets are all
    different, so two of one size never have all words in common.
    """
    side = lambda name: [F.col(c).alias(f"{name}_{c}") for c in ("place", "n", "at", "bits")]
    joined = entries.select("word", *side("a")).join(earlier.select("word", *side("b")), "word")
    needed = _needed(F.col("a_n"), F.col("b_n"), percent)
    most = F.least("a_n", "b_n") - (F.col("a_n") == F.col("b_n")).cast("int")
    left = F.least(F.col("a_n") - F.col("a_at"), F.col("b_n") - F.col("b_at"))
    differing = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    near = (needed <= F.least(most, left)) & (differing <= F.col("a_n") + F.col("b_n") - 2 * needed)
    return joined.where(near & (F.col("b_place") < F.col("a_place"))).select(F.col("a_place").alias("a"), F.col("b_place").alias("b")).distinct()


def _matches(pairs: DataFrame, split: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets match: place, and the earliest match as ``first``."""
    pairs = save_table(pairs, "line-pairs")
    places = save_table(pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct(), "line-places")
    sets = save_table(split.join(_small(places), "place", "left_semi").select("place", F.array_distinct(F.transform(_words(F.col("text")), lambda w: F.xxhash64(w))).alias("set")), "line-sets")
    both = pairs.join(sets.select(F.col("place").alias("a"), F.col("set").alias("a_set")), "a").join(sets.select(F.col("place").alias("b"), F.col("set").alias("b_set")), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    alike = common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent
    return save_table(both.where(alike).groupBy(F.col("a").alias("place")).agg(F.min("b").alias("first")), "line-matches")


def repeated_lines(docs: DataFrame, percent: int = 85, least_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that match an earlier one: doc_id, line (from 0), first_doc_id and first_line of an earlier match.

    Two lines match if ``percent`` of the words in either are in both (Jaccard similarity of their sets of lower-case
    words). Lines are ordered by doc_id and their place in the text. Lines with fewer than ``least_words`` different
    words are left alone, as are null texts and documents without an id. Rows that repeat an id share their lines'
    places; a place never counts as earlier than itself.

    Lines with equal sets are first reduced to the earliest. Each set then meets the earliest set of every
    frequent prefix word, which settles large groups of similar lines without pairing them; only what is left meets all
    earlier sets.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequency = save_table(word_frequency(texts), "word-frequency")
    split = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select(F.struct("doc_id", "line").alias("place"), "text")
    coded = with_scalars(split, frequency).select("place", _codes(F.col("text")).alias("codes"))
    n = F.size("codes")
    lines = save_table(coded.select(
        "place", F.xxhash64("codes").alias("words"), n.alias("n"), _parities(F.col("codes")).alias("bits"),
        F.slice("codes", 1, n - F.ceil(n * percent / F.lit(100.0) - 1e-9).cast("int") + 1).alias("prefix"),
    ), "lines").where(F.col("n") >= least_words)  # a filter before the write would split every line twice

    first = [F.any_value(c).alias(c) for c in ("n", "bits", "prefix")]
    sets = save_table(lines.groupBy("words").agg(F.min("place").alias("place"), *first), "line-classes")
    shared = sets.select("place", "n", "bits", F.posexplode("prefix").alias("at", "code")).where(_level(F.col("code")) > SINGLE)
    entries = shared.select(F.hash("code").alias("word"), "place", "n", "at", "bits")  # words that share a hash only add candidates
    frequent = shared.where(_level(F.col("code")) >= FREQUENT).select(F.hash("code").alias("word"), "place", "n", "at", "bits")
    earliest = frequent.groupBy("word").agg(F.min(F.struct("place", "n", "at", "bits")).alias("x")).select("word", "x.*")
    settled = _matches(_candidates(frequent, earliest, percent), split, percent)
    others = entries.join(settled, "place", "left_anti")
    matches = settled.unionByName(_matches(_candidates(others, entries, percent), split, percent))

    found = sets.select("words", F.col("place").alias("own")).join(matches.withColumnRenamed("place", "own"), "own", "left")
    earlier = F.coalesce("first", "own")
    removed = lines.select("place", "words").join(found, "words").where(earlier < F.col("place"))
    return removed.select("place.*", earlier["doc_id"].alias("first_doc_id"), earlier["line"].alias("first_line"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts; other columns and texts without such lines stay as they are.

    Where several rows share an id, a line's place does not tell whose it is, so their texts stay whole.
    """
    gone = repeated_lines(docs, id_col=id_col, text_col=text_col, **options).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("gone"))
    shared = docs.groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(F.count("*").alias("rows")).where("rows > 1")
    gone = save_table(gone.join(shared, "doc_id", "left_anti").select(F.col("doc_id").alias("gone_id"), "gone"), "lines-to-remove")
    size = F.size("gone")
    after = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("gone", i - 1) + 1)  # the first line after the i-th that goes
    kept = lambda lines: F.flatten(F.transform(F.sequence(F.lit(0), size), lambda i: F.slice(lines, after(i) + 1, F.coalesce(F.get("gone", i), F.size(lines)) - after(i))))
    # The one-element array names the split text, so that it is split once and not for every run of lines.
    text = F.array_join(F.transform(F.array(F.split(F.col("row")[text_col], "\n")), kept)[0], "\n")
    rows = docs.select(F.struct("*").alias("row")).join(_small(gone, 48 + 4 * F.size("gone")), F.col("row")[id_col] == F.col("gone_id"), "left")
    return rows.select(*[F.when(F.col("gone").isNotNull(), text).otherwise(F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that an earlier line matches."""
    return repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
