"""Quality rules for documents, judged for each text and for the host it comes from.

A text fails by itself if it is very short or mostly repeats itself. Beyond that, the failures of every rule are
summed by host, and each host's failure rates are shrunk towards the corpus with a beta prior fitted to all hosts, so
a host with few documents is not condemned by one of them. All documents of a host whose shrunk rate of some rule is
above the limit are rejected. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.store import save_table
from cardlens.operators.scalars import with_scalars
from cardlens.sources.tables import table_path

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = {  # of measured texts; the names are those of the failure counts by host
    "base": "base_failed",
    "symbols": "n_symbols * 10 > n_words",
    "lines": "n_dup_lines * 10 > n_lines * 3",
}


def measure(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``row`` (all columns of ``docs``), ``host``, the text's measures and ``base_failed``.

    n_words counts words between ASCII white space, word_chars their characters, n_symbols the characters of
    ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words the words inside
    three-word windows that occur twice or more in the text. A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"), F.col(host_col).alias("host"),
        F.array_remove(F.split(text, GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    ).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    starts = lambda words: F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    following = lambda words, i: (F.get(words, i + 1), F.get(words, i + 2))
    hashed = split.select(
        "row", "host", "n_symbols", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts("hashes"), lambda w, i: F.xxhash64(w, *following("hashes", i))).alias("hashes"),
    )
    # Only a text whose windows' hashes repeat can repeat a window; its windows are then compared as they are.
    windows = F.transform(starts("words"), lambda w, i: F.struct(F.concat_ws(" ", w, *following("words", i)).alias("w"), i.alias("i")))
    ordered = hashed.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(windows)))
    same = lambda w, at: F.coalesce(F.get("windows", at)["w"] == w["w"], F.lit(False))
    repeated = F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    placed = ordered.withColumn("windows", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    covered = F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    counted = placed.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.select("row", "host", *MEASURES, "n_lines", failed.alias("base_failed"))


def rejected_hosts(measured: DataFrame, limit: float = 0.5) -> DataFrame:
    """Hosts (column ``host``) with a rule whose shrunk failure rate is above ``limit``.

    The prior of a rule is the beta distribution with the mean and the variance of the rate over hosts, weighted by
    their documents and less what chance alone would add. Documents without a host have no host to be judged by.
    """
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.expr(failed)).alias(f"failed_{name}") for name, failed in RULES.items()]
    )
    hosts = save_table(hosts, "host-failures")  # the prior reads it too, and would measure every text again
    n, moments = F.col("n"), []
    for name in RULES:
        failed = F.col(f"failed_{name}")
        mean = F.sum(failed) / F.sum(n)
        moments += [mean.alias(f"mean_{name}"), (F.sum(failed * failed / n) / F.sum(n) - mean * mean).alias(f"variance_{name}")]
    prior = hosts.agg(*moments, (F.count("*") / F.sum(n)).alias("chance"))
    return with_scalars(hosts, prior).where(_any(_shrunk(name) > limit for name in RULES)).select("host")


def _shrunk(name: str) -> Column:
    """Posterior mean failure rate of a host; the prior counts as one to a million documents."""
    mean = F.col(f"mean_{name}")
    spread = mean * (1 - mean)
    between = F.greatest(F.col(f"variance_{name}") - spread * F.col("chance"), F.lit(1e-12))
    weight = F.least(F.greatest(spread / between - 1, F.lit(1.0)), F.lit(1e6))
    return (F.col(f"failed_{name}") + mean * weight) / (F.col("n") + weight)


def _any(conditions) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def judge(measured: DataFrame, limit: float = 0.5) -> DataFrame:
    """Measured texts with the verdict ``kept``: neither the text nor its host failed. One row per input row.

    ``measured`` is used twice, for the hosts and for the verdicts. Its rows are never shuffled as long as the list of
    rejected hosts is small enough for Spark to broadcast it.
    """
    hosts = save_table(rejected_hosts(measured, limit), "rejected-hosts").withColumn("host_failed", F.lit(True))
    kept = ~F.col("base_failed") & F.col("host_failed").isNull()
    return measured.join(hosts, "host", "left").withColumn("kept", kept).drop("host_failed")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    # The number keeps the filter above the measures; below them Spark would write them out again for each use.
    numbered = measure(docs, text_col, host_col).withColumn("number", F.monotonically_increasing_id())
    return judge(numbered, limit).where(F.col("kept") & (F.col("number") >= 0)).select("row.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for the host."""
    measured = measure(spark.read.parquet(table_path(data_dir, "documents")))
    saved = save_table(measured.withColumn("row", F.struct("row.doc_id")), "text-measures")
    return judge(saved).select("row.doc_id", *MEASURES, "base_failed", "kept")
