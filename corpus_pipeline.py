"""From raw documents to training sequences: reject poor texts, drop repeated lines and near duplicates, pack the rest.

Each stage takes the session, the documents that the stage before kept, and the folder of the tables. All but the last
return documents with the same columns; the last returns the places of their pieces in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.lines import without_repeated_lines
from cardlens.llm.near_duplicates import keep_one_of_each
from cardlens.llm.packing import pack_documents
from cardlens.llm.quality import keep_good
from cardlens.llm.store import save_table
from cardlens.llm.tokens import tokenizer_path
from cardlens.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by themselves and by their source."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that match an earlier one."""
    cleaned = without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces, placed in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
