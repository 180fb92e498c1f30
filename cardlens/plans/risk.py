"""Transaction risk ranking: feature table, rule score, chronological and stratified splits,
category vocabularies, the fixed-capacity review queue, thresholds and review reports.

Orders over the whole table (queue rank, time split) use range-partitioned global
positions where each row's rank is a result. Reports that only need to know who is in the
queue find its first row from counts instead. "Previous transaction of the same user" is a
window per user and hour, so a shared kiosk account with a large share of rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.numeric import ratio
from cardlens.functions.risk import NO_PREVIOUS_MINUTES, flag_columns, normalized_category, rule_score
from cardlens.operators.metrics import exact_quantile, ranking_metrics
from cardlens.operators.ranking import at_or_after, first_above, global_positions, numbered
from cardlens.operators.scalars import with_scalars
from cardlens.operators.sequence import with_neighbor
from cardlens.sources.fraud import load_transactions
from cardlens.sources.schemas import CATEGORY_COLUMNS, FRAUD_BASE_COLUMNS

DEFAULT_REVIEW_RATE = 0.10
DEFAULT_CALIBRATION = 0.20
DEFAULT_TEST = 0.20
SPLITS = ["train", "calibration", "test"]
TIME_ORDER = ["transaction_time", "transaction_id"]
FLAG_COLUMNS = [
    "rapid_low_value",
    "is_manual_keyed",
    "is_digital_goods",
    "is_travel",
    "is_mobile",
    "is_non_us",
    "is_overnight",
]
# Risk buckets by rank percentile, highest first: (name, rank_pct strictly above).
RISK_BUCKETS = [("Critical", 0.99), ("High", 0.95), ("Medium", 0.80)]
LOW_BUCKET = "Low"
BROADCAST_VALUES = 1_000_000  # a vocabulary of up to so many values is sent to all tasks


class SplitError(ValueError):
    """A split part is empty or holds a single label class."""


def _check_rate(review_rate: float) -> None:
    if not 0 < review_rate < 1:
        raise ValueError(f"review_rate must be in (0, 1): {review_rate}")


# ---------------------------------------------------------------- features

def feature_table(transactions: DataFrame) -> DataFrame:
    """Base columns plus hour, day_index (Monday 0), minutes since the user's previous row by
    (time, id) (9999.0 for the first) and the seven flags."""
    nb = with_neighbor(transactions, "user_id", TIME_ORDER, ["transaction_time"], later=False, prefix="prev_")
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("prev_transaction_time"), F.col("transaction_time"))
    hour = F.hour("transaction_time")
    feats = nb.withColumns(
        {
            "hour": hour.cast("int"),
            "day_index": F.weekday("transaction_time").cast("int"),
            "inter_txn_minutes": F.coalesce(gap_micros.cast("double") / F.lit(60_000_000.0), F.lit(NO_PREVIOUS_MINUTES)),
        }
    ).withColumns(flag_columns(gap_micros, hour))
    label = ["is_fraud"] if "is_fraud" in transactions.columns else []
    return feats.select(*FRAUD_BASE_COLUMNS, *label, "hour", "day_index", "inter_txn_minutes", *FLAG_COLUMNS)


def scored_by_rule(transactions: DataFrame) -> DataFrame:
    """Feature table plus ``rule_score`` (integer hundredths)."""
    return feature_table(transactions).withColumn("rule_score", rule_score())


def rule_risk_score(transactions: DataFrame) -> DataFrame:
    return scored_by_rule(transactions).select(
        "transaction_id", "transaction_time", (F.col("rapid_low_value") == 1).alias("rapid_low_value"), "rule_score", "is_fraud"
    )


# ---------------------------------------------------------------- queue

def risk_bucket(rank_pct):
    b = None
    for name, edge in RISK_BUCKETS:
        b = F.when(rank_pct > edge, F.lit(name)) if b is None else b.when(rank_pct > edge, F.lit(name))
    return b.otherwise(F.lit(LOW_BUCKET))


def capacity_queue(scored: DataFrame, score: str, review_rate: float = DEFAULT_REVIEW_RATE, num_partitions: int | None = None) -> DataFrame:
    """Add rank_pct (position in ascending (score, time, id) / n), risk_flag for the top
    ``review_rate`` share and risk_bucket."""
    _check_rate(review_rate)
    order = [F.col(score).asc(), F.col("transaction_time").asc(), F.col("transaction_id").asc()]
    ranked, n = global_positions(scored, order, "_queue_pos", num_partitions)
    rank_pct = F.col("_queue_pos").cast("double") / F.lit(float(max(n, 1)))
    return ranked.withColumn("rank_pct", rank_pct).drop("_queue_pos").withColumns(
        {
            "risk_flag": (F.col("rank_pct") > F.lit(1.0 - review_rate)).cast("int"),
            "risk_bucket": risk_bucket(F.col("rank_pct")),
        }
    )


def flag_top_share(scored: DataFrame, score: str, review_rate: float = DEFAULT_REVIEW_RATE, buckets: bool = False) -> DataFrame:
    """The risk_flag (and, if asked, the risk_bucket) of ``capacity_queue`` without the rank, and without sorting the rows."""
    _check_rate(review_rate)
    rows = numbered(scored)
    n = rows.count()
    edges = [1.0 - review_rate] + [edge for _, edge in RISK_BUCKETS if buckets]
    above = at_or_after(rows, [score, *TIME_ORDER, "_row"], [first_above(n, edge) for edge in edges])
    added = {"risk_flag": above[0].cast("int")}
    if buckets:
        names = [F.when(inside, F.lit(name)) for (name, _), inside in zip(RISK_BUCKETS, above[1:])]
        added["risk_bucket"] = F.coalesce(*names, F.lit(LOW_BUCKET))
    return rows.withColumns(added).drop("_row")


def capacity_review_queue(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    q = capacity_queue(scored_by_rule(transactions), "rule_score", review_rate)
    return q.select("transaction_id", "transaction_time", F.col("rule_score").alias("risk_score"), "rank_pct", "risk_flag", "risk_bucket")


# ---------------------------------------------------------------- splits

def chronological_split(
    df: DataFrame, calibration: float = DEFAULT_CALIBRATION, test: float = DEFAULT_TEST, validate: bool = True,
    num_partitions: int | None = None, then: tuple[Column, ...] = (),
) -> DataFrame:
    """Add ``position`` (0-based in (time, id) order) and ``split``: the first
    floor(n(1-c-t)) rows train, up to floor(n(1-t)) calibration, the rest test. ``then`` orders copies of a row."""
    if not (calibration > 0 and test > 0 and calibration + test < 1):
        raise ValueError("calibration and test shares must be > 0 with a sum below 1")
    ranked, n = global_positions(df, [F.col("transaction_time").asc(), F.col("transaction_id").asc(), *then], "_split_pos", num_partitions)
    train_end = int(n * (1 - calibration - test))
    cal_end = int(n * (1 - test))
    pos = F.col("_split_pos") - 1
    split = F.when(pos < train_end, F.lit("train")).when(pos < cal_end, F.lit("calibration")).otherwise(F.lit("test"))
    out = ranked.withColumn("position", pos.cast("long")).withColumn("split", split).drop("_split_pos")
    if validate:
        _check_parts(out, {"train": train_end, "calibration": cal_end - train_end, "test": n - cal_end})
    return out


def _check_parts(df: DataFrame, sizes: dict[str, int]) -> None:
    for name, size in sizes.items():
        if size <= 0:
            raise SplitError(f"split part '{name}' is empty")
    if "is_fraud" in df.columns:
        classes = {r[0]: r[1] for r in df.groupBy("split").agg(F.count_distinct("is_fraud")).collect()}
        single = [s for s in sizes if classes.get(s, 0) < 2]
        if single:
            raise SplitError(f"split parts with a single label class: {', '.join(single)}")


def stratified_split(
    df: DataFrame, calibration: float = DEFAULT_CALIBRATION, test: float = DEFAULT_TEST, seed: int = 42,
    num_partitions: int | None = None, validate: bool = True,
) -> DataFrame:
    """Per label class, order rows by a seeded hash of the id and cut at the same shares, so
    each part holds the label rate of the whole (exact sizes per class, not sampled)."""
    if not (calibration > 0 and test > 0 and calibration + test < 1):
        raise ValueError("calibration and test shares must be > 0 with a sum below 1")
    h = F.xxhash64(F.col("transaction_id"), F.lit(seed))
    keyed = df.withColumn("_h", h)
    ranked, _ = global_positions(keyed, [F.col("is_fraud").asc(), F.col("_h").asc(), F.col("transaction_id").asc()], "_sp", num_partitions)
    # Class sizes from the cached ranked rows: the input is not computed a second time.
    counts = {r[0]: r[1] for r in ranked.groupBy("is_fraud").count().collect()}
    # Class c occupies positions after all smaller classes.
    offset, cuts = 0, []
    for c in sorted(counts):
        n_c = counts[c]
        cuts.append((c, offset, offset + int(n_c * (1 - calibration - test)), offset + int(n_c * (1 - test))))
        offset += n_c
    split = None
    for c, start, t_end, c_end in cuts:
        local = F.col("_sp") - 1
        expr = F.when(local < t_end, F.lit("train")).when(local < c_end, F.lit("calibration")).otherwise(F.lit("test"))
        split = F.when(F.col("is_fraud") == c, expr) if split is None else split.when(F.col("is_fraud") == c, expr)
    out = ranked.withColumn("split", split).drop("_h", "_sp")
    if validate:
        sizes = {r[0]: r[1] for r in out.groupBy("split").count().collect()}
        _check_parts(out, {s: sizes.get(s, 0) for s in SPLITS})
    return out


# ---------------------------------------------------------------- vocabulary

def category_vocabulary(train: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Per categorical column, normalised distinct values sorted by code point, coded 0, 1, ..."""
    stacked = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), normalized_category(F.col(c)).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    distinct = stacked.distinct()
    # One partition per column over its distinct values only.
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_vocabulary(df: DataFrame, vocab: DataFrame, columns=CATEGORY_COLUMNS, suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` per categorical column; values absent from the vocabulary get -1.

    The rows stay where they are: dealt by value, all rows of a common category would be one task."""
    vocab = F.broadcast(vocab) if vocab.count() <= BROADCAST_VALUES else vocab
    out = df
    for c in columns:
        v = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(c + suffix))
        out = out.withColumn(f"_n_{c}", normalized_category(F.col(c))).join(
            v, F.col(f"_n_{c}") == F.col(f"_v_{c}"), "left"
        )
        out = out.withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(-1)).cast("int")).drop(f"_n_{c}", f"_v_{c}")
    return out


# ---------------------------------------------------------------- thresholds

def review_threshold(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    """Threshold = (1 - rate) quantile of calibration rule scores (linear interpolation);
    share_above = share of test rows scoring at or above it."""
    _check_rate(review_rate)
    spark = transactions.sparkSession
    split = chronological_split(scored_by_rule(transactions))
    cal = split.filter(F.col("split") == "calibration")
    thr, m = exact_quantile(cal, "rule_score", 1.0 - review_rate)
    share = split.filter(F.col("split") == "test").agg(
        F.avg((F.col("rule_score") >= F.lit(thr)).cast("double")).alias("share_above")
    )
    return share.select(
        F.lit(float(review_rate)).alias("review_rate"),
        F.lit(thr).cast("double").alias("threshold"),
        F.lit(m).cast("bigint").alias("calibration_rows"),
        "share_above",
    )


def approx_review_threshold(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE, accuracy: int = 10000) -> DataFrame:
    """Approximate (1 - rate) score quantile with ``percentile_approx`` (rank error at most
    n/accuracy) and the exact share of rows at or above it. One aggregation pass; the sketch
    is mergeable, so no step holds all scores."""
    _check_rate(review_rate)
    scored = scored_by_rule(transactions)
    thr = scored.agg(F.percentile_approx(F.col("rule_score").cast("double"), 1.0 - review_rate, accuracy).alias("threshold"))
    j = with_scalars(scored, thr)
    return j.groupBy("threshold").agg(F.avg((F.col("rule_score") >= F.col("threshold")).cast("double")).alias("share_at_or_above")).select(
        F.lit(float(review_rate)).alias("review_rate"), F.col("threshold").cast("double").alias("threshold"), "share_at_or_above"
    )


# ---------------------------------------------------------------- reports

def rule_ranking_metrics(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    q = flag_top_share(scored_by_rule(transactions).select(*TIME_ORDER, "rule_score", "is_fraud"), "rule_score", review_rate)
    return ranking_metrics(q, "rule_score")


def velocity_sub_analysis(transactions: DataFrame, minutes: float = 10.0, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    """Rapid rows (gap < minutes), fraud among them, and the share of that fraud the queue flags."""
    scored = scored_by_rule(transactions).select(*TIME_ORDER, "rule_score", "inter_txn_minutes", "is_fraud")
    q = flag_top_share(scored, "rule_score", review_rate)
    rapid = F.col("inter_txn_minutes") < F.lit(float(minutes))
    agg = q.agg(
        F.count_if(rapid).alias("rapid_txns"),
        F.count_if(rapid & (F.col("is_fraud") == 1)).alias("rapid_fraud"),
        F.count_if(rapid & (F.col("is_fraud") == 1) & (F.col("risk_flag") == 1)).alias("rapid_caught"),
    )
    return agg.select(
        F.lit(float(minutes)).alias("rapid_minutes"), "rapid_txns", "rapid_fraud", "rapid_caught",
        F.when(F.col("rapid_fraud") > 0, F.col("rapid_caught") * 100.0 / F.col("rapid_fraud")).alias("rapid_catch_rate_pct"),
    )


def split_summary(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    """Rows, fraud rows and rate, and flagged rate per chronological split; the queue flag is
    computed within each split. The first row of each split and of each queue is found from counts."""
    _check_rate(review_rate)
    rows = numbered(scored_by_rule(transactions).select(*TIME_ORDER, "rule_score", "is_fraud"))
    n = rows.count()
    ends = [0, int(n * (1 - DEFAULT_CALIBRATION - DEFAULT_TEST)), int(n * (1 - DEFAULT_TEST)), n]
    sizes = {name: end - start for name, start, end in zip(SPLITS, ends, ends[1:])}
    calibration, test = at_or_after(rows, [*TIME_ORDER, "_row"], ends[1:3])
    rows = rows.withColumn("_part", calibration.cast("int") + test.cast("int"))
    rows = rows.withColumn("split", F.element_at(F.array(*map(F.lit, SPLITS)), F.col("_part") + 1))
    _check_parts(rows, sizes)
    firsts = [start + first_above(sizes[name], 1.0 - review_rate) for name, start in zip(SPLITS, ends)]
    above = at_or_after(rows, ["_part", "rule_score", *TIME_ORDER, "_row"], firsts)
    flagged = F.element_at(F.array(*above), F.col("_part") + 1)
    agg = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"), F.count_if(flagged).alias("flagged")
    )
    return agg.select(
        "split", "rows", "fraud_rows", ratio(F.col("fraud_rows"), F.col("rows")).alias("fraud_rate"),
        ratio(F.col("flagged"), F.col("rows")).alias("flagged_rate"),
    )


def review_mix(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    """Queue outcomes by risk bucket, entry mode and merchant category (exact values, NULL kept)."""
    scored = scored_by_rule(transactions).select(*TIME_ORDER, "rule_score", "entry_mode", "merchant_category", "is_fraud")
    q = flag_top_share(scored, "rule_score", review_rate, buckets=True)
    dims = ["risk_bucket", "entry_mode", "merchant_category"]
    stacked = q.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("kv"),
        "risk_flag", "is_fraud",
    ).select("kv.dimension", "kv.value", "risk_flag", "is_fraud")
    agg = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("risk_flag") == 1).alias("flagged"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
    )
    return agg.withColumn("flagged_rate", ratio(F.col("flagged"), F.col("transactions")))


def amount_score_by_segment(transactions: DataFrame) -> DataFrame:
    """Mean amount, mean rule score and fraud rate per (device_type, merchant_category)."""
    s = scored_by_rule(transactions)
    return s.groupBy("device_type", "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.avg(F.col("rule_score").cast("double")).alias("mean_score"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )


def flag_rate_lift(transactions: DataFrame, review_rate: float = DEFAULT_REVIEW_RATE) -> DataFrame:
    """Flag rate of each categorical value relative to the overall flag rate."""
    q = flag_top_share(scored_by_rule(transactions).select(*TIME_ORDER, "rule_score", *CATEGORY_COLUMNS), "rule_score", review_rate)
    stacked = q.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])).alias("kv"),
        "risk_flag",
    ).select("kv.column_name", "kv.value", "risk_flag")
    agg = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("transactions"), F.sum("risk_flag").alias("flagged"))
    overall = q.agg(F.avg(F.col("risk_flag").cast("double")).alias("overall"))
    j = with_scalars(agg, overall)
    flag_rate = F.col("flagged").cast("double") / F.col("transactions")
    return j.select(
        "column_name", "value", "transactions", flag_rate.alias("flag_rate"),
        F.when(F.col("overall") > 0, flag_rate / F.col("overall")).alias("lift"),
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_transactions(spark, data_dir)


def run_fraud_feature_table(spark, data_dir):
    return feature_table(_tx(spark, data_dir))


def run_rule_risk_score(spark, data_dir):
    return rule_risk_score(_tx(spark, data_dir))


def run_capacity_review_queue(spark, data_dir):
    return capacity_review_queue(_tx(spark, data_dir))


def run_chronological_split(spark, data_dir):
    return chronological_split(_tx(spark, data_dir)).select("transaction_id", "transaction_time", "position", "split", "is_fraud")


def run_stratified_split(spark, data_dir):
    return stratified_split(_tx(spark, data_dir)).select("transaction_id", "transaction_time", "split", "is_fraud")


def run_category_vocabulary(spark, data_dir):
    split = chronological_split(_tx(spark, data_dir))
    return category_vocabulary(split.filter(F.col("split") == "train"))


def run_review_threshold(spark, data_dir):
    return review_threshold(_tx(spark, data_dir))


def run_approx_review_threshold(spark, data_dir):
    return approx_review_threshold(_tx(spark, data_dir))


def run_ranking_metrics(spark, data_dir):
    return rule_ranking_metrics(_tx(spark, data_dir))


def run_velocity_sub_analysis(spark, data_dir):
    return velocity_sub_analysis(_tx(spark, data_dir))


def run_split_summary(spark, data_dir):
    return split_summary(_tx(spark, data_dir))


def run_review_mix(spark, data_dir):
    return review_mix(_tx(spark, data_dir))


def run_amount_score_by_segment(spark, data_dir):
    return amount_score_by_segment(_tx(spark, data_dir))


def run_flag_rate_lift(spark, data_dir):
    return flag_rate_lift(_tx(spark, data_dir))


# ---------------------------------------------------------------- SQL statements of the same results

_FEATURES_CTE = """
with u as (select * from (
  select transaction_id,
         case when regexp_full_match(transaction_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                then try_strptime(transaction_time, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])
              when regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                then try_strptime(transaction_time, '%Y-%m-%d %H:%M:%S') end as transaction_time,
         amount, user_id, device_type, merchant_category, ip_country, entry_mode, is_fraud
  from fraud_transactions) where transaction_time is not null),
l as (select *, epoch_us(transaction_time) - epoch_us(lag(transaction_time) over (
                  partition by user_id order by transaction_time, transaction_id)) as gap from u),
feat as (select transaction_id, transaction_time, amount, user_id, device_type, merchant_category, ip_country, entry_mode, is_fraud,
                hour(transaction_time)::int as hour, (isodow(transaction_time) - 1)::int as day_index,
                coalesce(gap / 60000000.0, 9999.0) as inter_txn_minutes,
                (gap is not null and gap < 600000000 and amount < 100)::int as rapid_low_value,
                coalesce(entry_mode = 'Manual_Keyed', false)::int as is_manual_keyed,
                coalesce(merchant_category = 'Digital Goods', false)::int as is_digital_goods,
                coalesce(merchant_category = 'Travel', false)::int as is_travel,
                coalesce(device_type = 'mobile', false)::int as is_mobile,
                (ip_country is distinct from 'US')::int as is_non_us,
                (hour(transaction_time) between 0 and 5)::int as is_overnight
         from l),
sc as (select *, (75 * is_manual_keyed + 65 * is_digital_goods + 20 * is_travel + 30 * is_mobile + 25 * is_non_us
                  + 100 * rapid_low_value + 20 * is_overnight)::int as rule_score from feat),
q as (select *, row_number() over (order by rule_score, transaction_time, transaction_id) / count(*) over () as rank_pct from sc),
qf as (select *, (rank_pct > 1 - 0.10)::int as risk_flag,
              case when rank_pct > 0.99 then 'Critical' when rank_pct > 0.95 then 'High' when rank_pct > 0.80 then 'Medium'
                   else 'Low' end as risk_bucket from q)
"""

FRAUD_FEATURE_TABLE_SQL = _FEATURES_CTE + "select * from feat"

RULE_RISK_SCORE_SQL = _FEATURES_CTE + """
select transaction_id, transaction_time, rapid_low_value = 1 as rapid_low_value, rule_score, is_fraud from sc
"""

CAPACITY_REVIEW_QUEUE_SQL = _FEATURES_CTE + """
select transaction_id, transaction_time, rule_score as risk_score, rank_pct, risk_flag, risk_bucket from qf
"""

_SPLIT_CTE = _FEATURES_CTE + """
, sp as (select *, row_number() over (order by transaction_time, transaction_id) - 1 as position, count(*) over () as n from sc),
sp2 as (select *, case when position < floor(n * (1 - 0.20 - 0.20)) then 'train'
                       when position < floor(n * (1 - 0.20)) then 'calibration' else 'test' end as split from sp)
"""

CHRONOLOGICAL_SPLIT_SQL = _SPLIT_CTE + "select transaction_id, transaction_time, position, split, is_fraud from sp2"

CATEGORY_VOCABULARY_SQL = _SPLIT_CTE + """
, t as (select * from sp2 where split = 'train'),
v as (select 'device_type' as column_name, coalesce(nullif(trim(device_type), ''), 'UNKNOWN') as value from t
      union select 'merchant_category', coalesce(nullif(trim(merchant_category), ''), 'UNKNOWN') from t
      union select 'ip_country', coalesce(nullif(trim(ip_country), ''), 'UNKNOWN') from t
      union select 'entry_mode', coalesce(nullif(trim(entry_mode), ''), 'UNKNOWN') from t)
select column_name, value, (row_number() over (partition by column_name order by value) - 1)::int as code from v
"""

REVIEW_THRESHOLD_SQL = _SPLIT_CTE + """
, thr as (select quantile_cont(rule_score, 0.9) as threshold, count(*) as m from sp2 where split = 'calibration')
select 0.10::double as review_rate, threshold::double as threshold, m::bigint as calibration_rows,
       (select avg((rule_score >= threshold)::double) from sp2 where split = 'test') as share_above
from thr
"""

RANKING_METRICS_SQL = _FEATURES_CTE + """
, h as (select rule_score, count(*) as c, sum(is_fraud) as p from qf group by 1),
cum as (select *, sum(c) over (order by rule_score rows between unbounded preceding and current row) as upto,
               sum(p) over (order by rule_score desc rows between unbounded preceding and current row) as tp_s,
               sum(c) over (order by rule_score desc rows between unbounded preceding and current row) as at_or_above from h),
tot as (select sum(c) as n, sum(p) as pp from h),
m as (select (sum(p * (upto - c + 1 + upto) / 2.0) - any_value(pp) * (any_value(pp) + 1) / 2.0)
               / (any_value(pp) * (any_value(n) - any_value(pp))) as roc_auc,
             sum(case when p > 0 then (p / pp) * tp_s / at_or_above end) as pr_auc
      from cum, tot),
k as (select greatest(1, floor(0.05 * n))::bigint as k from tot),
top as (select sum(is_fraud) as tp5 from (select is_fraud from qf order by rule_score desc, transaction_id asc
                                          limit (select k from k))),
cf as (select count(*) filter (where is_fraud = 0 and risk_flag = 0)::double as tn,
              count(*) filter (where is_fraud = 0 and risk_flag = 1)::double as fp,
              count(*) filter (where is_fraud = 1 and risk_flag = 0)::double as fn,
              count(*) filter (where is_fraud = 1 and risk_flag = 1)::double as tp from qf)
select n::double as rows, pp::double as fraud_events, tp as fraud_caught,
       coalesce(100.0 * tp / nullif(tp + fn, 0), 0) as recall_pct, roc_auc, pr_auc,
       coalesce(100.0 * tp / nullif(tp + fp, 0), 0) as precision_pct,
       tp5 / k::double as precision_at_5pct, coalesce(tp5 / nullif(pp, 0)::double, 0) as recall_at_5pct,
       k::double as top_5pct_queue_size, tp + fp as flagged_queue_size,
       coalesce(100.0 * fp / nullif(fp + tn, 0), 0) as false_positive_rate_pct, tn, fp, fn, tp
from tot, m, k, top, cf
"""

VELOCITY_SUB_ANALYSIS_SQL = _FEATURES_CTE + """
select 10.0::double as rapid_minutes, count(*) filter (where inter_txn_minutes < 10)::bigint as rapid_txns,
       count(*) filter (where inter_txn_minutes < 10 and is_fraud = 1)::bigint as rapid_fraud,
       count(*) filter (where inter_txn_minutes < 10 and is_fraud = 1 and risk_flag = 1)::bigint as rapid_caught,
       100.0 * count(*) filter (where inter_txn_minutes < 10 and is_fraud = 1 and risk_flag = 1)
         / nullif(count(*) filter (where inter_txn_minutes < 10 and is_fraud = 1), 0) as rapid_catch_rate_pct
from qf
"""

SPLIT_SUMMARY_SQL = _SPLIT_CTE + """
, r as (select split, is_fraud,
               (row_number() over (partition by split order by rule_score, transaction_time, transaction_id)
                  / count(*) over (partition by split) > 1 - 0.10)::int as flag from sp2)
select split, count(*)::bigint as rows, count(*) filter (where is_fraud = 1)::bigint as fraud_rows,
       count(*) filter (where is_fraud = 1) / count(*)::double as fraud_rate, sum(flag) / count(*)::double as flagged_rate
from r group by 1
"""

REVIEW_MIX_SQL = _FEATURES_CTE + """
, s as (select 'risk_bucket' as dimension, risk_bucket as value, risk_flag, is_fraud from qf
        union all select 'entry_mode', entry_mode, risk_flag, is_fraud from qf
        union all select 'merchant_category', merchant_category, risk_flag, is_fraud from qf)
select dimension, value, count(*)::bigint as transactions, count(*) filter (where risk_flag = 1)::bigint as flagged,
       count(*) filter (where is_fraud = 1)::bigint as fraud, count(*) filter (where risk_flag = 1) / count(*)::double as flagged_rate
from s group by 1, 2
"""

AMOUNT_SCORE_BY_SEGMENT_SQL = _FEATURES_CTE + """
select device_type, merchant_category, count(*)::bigint as transactions, avg(amount::double) as mean_amount,
       avg(rule_score::double) as mean_score, avg(is_fraud::double) as fraud_rate
from sc group by 1, 2
"""

FLAG_RATE_LIFT_SQL = _FEATURES_CTE + """
, s as (select 'device_type' as column_name, device_type as value, risk_flag from qf
        union all select 'merchant_category', merchant_category, risk_flag from qf
        union all select 'ip_country', ip_country, risk_flag from qf
        union all select 'entry_mode', entry_mode, risk_flag from qf),
o as (select avg(risk_flag::double) as overall from qf)
select column_name, value, count(*)::bigint as transactions, sum(risk_flag) / count(*)::double as flag_rate,
       case when any_value(overall) > 0 then sum(risk_flag) / count(*)::double / any_value(overall) end as lift
from s, o group by 1, 2
"""
