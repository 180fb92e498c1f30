"""One attempts table from the canonical source and the older export, each payment once.

An id that the canonical source knows keeps its canonical row, however new the older export's is. Inside one source the
current row of an id wins, as in the upserted table. Both rules are one maximum per id, so neither order nor repetition of
the rows matters. Rows are dealt to their ids first, so that a task sorts a share of the ids and not a whole input file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import scratch_folder
from cardlens.sources.payments import canonical_payments, parse_legacy_payments
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.sources.tables import modified_at, read_table, table_path
from cardlens.sources.versions import publish
from cardlens.streaming.upsert import WINNER_ORDER

SOURCES = {"canonical": "payments", "legacy": "legacy_payments"}  # in order of precedence


def available_sources(spark: SparkSession, data_dir: str) -> list[str]:
    """The sources that exist, best first; an error naming all of them if there is none."""
    paths = {source: table_path(data_dir, table) for source, table in SOURCES.items()}
    found = [source for source, path in paths.items() if modified_at(spark, path) is not None]
    if not found:
        raise FileNotFoundError(f"no payment attempts: neither {' nor '.join(paths.values())} exists")
    return found


def _read(spark: SparkSession, data_dir: str, source: str) -> tuple[DataFrame, DataFrame | None]:
    """Attempts of a source in the canonical layout, and the rows that could not be parsed."""
    rows = read_table(spark, data_dir, SOURCES[source])
    return (canonical_payments(rows), None) if source == "canonical" else parse_legacy_payments(rows)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts of the best source that exists, in the canonical layout."""
    return _read(spark, data_dir, available_sources(spark, data_dir)[0])[0]


def consolidate_payments(canonical: DataFrame | None, legacy: DataFrame | None) -> DataFrame:
    """One row per transaction_id of either source, with the ``source`` it comes from; one of them may be None."""
    ranked = [(rows, source, rank) for rank, (rows, source) in enumerate([(legacy, "legacy"), (canonical, "canonical")]) if rows is not None]
    if not ranked:
        raise ValueError("neither the canonical nor the legacy attempts are given")
    best = F.struct("rank", *WINNER_ORDER, "source")
    parts = [rows.select("transaction_id", F.lit(rank).alias("rank"), *WINNER_ORDER, F.lit(source).alias("source")).select("transaction_id", best.alias("row")) for rows, source, rank in ranked]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    winners = both.repartition("transaction_id").groupBy("transaction_id").agg(F.max("row").alias("row"))
    return winners.select("transaction_id", "row.*").select(*PAYMENT_COLUMNS, "source")


def run_consolidation_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Consolidate the sources that exist; write ``attempts`` and, if the older export is there, its ``quarantine``."""
    rows: dict[str, DataFrame] = {}
    for source in available_sources(spark, data_dir):
        rows[source], unparsed = _read(spark, data_dir, source)
        if unparsed is not None:
            publish(unparsed, f"{output_dir}/quarantine")
    return publish(consolidate_payments(rows.get("canonical"), rows.get("legacy")), f"{output_dir}/attempts")


def run_consolidate_payment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consolidation_job(spark, data_dir, scratch_folder(spark, "consolidated-payments"))


CONSOLIDATED_PAYMENTS_SQL = """
with t as (select *, trim(Timestamp) as ts_text, trim(Amount) as amt_text from legacy_payments),
p as (select *,
             case when regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                  then try_strptime(replace(ts_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) end as ts,
             case when regexp_full_match(amt_text, '[0-9]+(\\.[0-9]{1,2})?') then try_cast(amt_text as decimal(18,2)) end as amt
      from t),
every as (
  select transaction_id, user_id, payment_timestamp, amount, issuer_bank, card_brand, interchange_fee, payment_status, 'canonical' as source
  from payments
  union all
  select Transaction_ID, User_ID, ts, amt, Issuer_Bank, Card_Brand, null, Status, 'legacy' from p where ts is not null and amt > 0)
select * exclude (rn) from (
  select *, row_number() over (partition by transaction_id
                               order by source, payment_timestamp desc nulls last, payment_status desc nulls last, amount desc nulls last,
                                        user_id desc nulls last, issuer_bank desc nulls last, card_brand desc nulls last,
                                        interchange_fee desc nulls last) as rn
  from every)
where rn = 1
"""
