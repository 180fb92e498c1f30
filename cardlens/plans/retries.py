"""Day-to-day retry work: which declined payments to retry now, and how often retries broke the policy.

Both start from one current row per attempt, so repeated rows change nothing. The decline codes are a reference table of
two-character codes, at most 36 x 36 rows, and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.numeric import money, pct_rounded
from cardlens.functions.payments import decline_code, intent_id, is_success
from cardlens.operators.scalars import scalar_columns
from cardlens.session import scratch_folder
from cardlens.sources.policy import decline_wait_ranges, load_decline_policy
from cardlens.sources.tables import read_table
from cardlens.sources.versions import publish
from cardlens.streaming.upsert import latest_per_transaction

QUEUE_COLUMNS = [
    "intent_id", "user_id", "amount", "issuer_bank", "card_brand", "payment_status", "attempts", "last_attempt_time",
    "retry_from", "retry_until", "queue_state",
]


def _later(time: Column, minutes: Column) -> Column:
    return time + F.make_dt_interval(mins=minutes)


def open_intents(payments: DataFrame) -> DataFrame:
    """Intents without a success: the last attempt, how many there are, and whether they name one user and one amount."""
    last = F.max(F.struct("payment_timestamp", "transaction_id", "user_id", "amount", "issuer_bank", "card_brand", "payment_status")).alias("last")
    several = lambda c: F.coalesce(F.min(c) != F.max(c), F.lit(False)) | (F.count(c).between(1, F.count(F.lit(1)) - 1))
    found = latest_per_transaction(payments).groupBy(intent_id().alias("intent_id")).agg(
        last, F.count(F.lit(1)).alias("attempts"), F.max(is_success()).alias("paid"), (several("user_id") | several("amount")).alias("inconsistent"),
    )
    return found.where("not paid").drop("paid")


def retry_work_queue(payments: DataFrame, decline_codes: DataFrame, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """``(queue, quarantine)`` of unpaid intents as they stood at ``as_of``, by default the time of the newest attempt.

    The queue holds the intents whose last decline code may be retried, with the code's recommended time range: waiting
    before it, expired after it, else due. Without a recommended minimum the range begins with the last attempt, without
    a maximum it never ends. Intents with several users or amounts are quarantined, whatever their code.
    """
    now = F.lit(as_of).cast("timestamp_ntz") if as_of else scalar_columns(payments.agg(F.max("payment_timestamp").alias("as_of")))[0]
    known = payments.where(F.col("payment_timestamp") <= F.lit(as_of).cast("timestamp_ntz")) if as_of else payments
    intents = open_intents(known)
    columns = ["user_id", "amount", "issuer_bank", "card_brand", "payment_status"]
    flat = intents.select("intent_id", *[F.col(f"last.{c}").alias(c) for c in columns], "attempts", F.col("last.payment_timestamp").alias("last_attempt_time"), "inconsistent")
    allowed = load_decline_policy(decline_codes).where("automatic_retry_allowed").select("decline_code")
    ranges = allowed.join(decline_wait_ranges(decline_codes), "decline_code").select("decline_code", "wait_min_minutes", "wait_max_minutes")
    queue = flat.where("not inconsistent").withColumn("decline_code", decline_code()).join(F.broadcast(ranges), "decline_code")
    queue = queue.withColumns({
        "as_of": now,
        "retry_from": _later(F.col("last_attempt_time"), F.coalesce("wait_min_minutes", F.lit(0))),
        "retry_until": _later(F.col("last_attempt_time"), F.col("wait_max_minutes")),
    })
    state = F.when(F.col("as_of") < F.col("retry_from"), "waiting").when(F.col("as_of") > F.col("retry_until"), "expired").otherwise("due")
    return queue.withColumn("queue_state", state).select(*QUEUE_COLUMNS), flat.where("inconsistent").drop("inconsistent")


def false_retries(payments: DataFrame, decline_codes: DataFrame) -> DataFrame:
    """Per month: retries, those that followed a decline which must not be retried, their value and their successes.

    A retry is an attempt whose predecessor in the same intent, by time and id, was not a success. A missing or unknown
    decline code allows no retry. An intent holds one payment's few attempts, so each fits a task's window.
    """
    attempts = latest_per_transaction(payments).select(intent_id().alias("intent_id"), "payment_timestamp", "transaction_id", "amount", "payment_status")
    order = Window.partitionBy("intent_id").orderBy("payment_timestamp", "transaction_id")
    paired = attempts.withColumns({"place": F.row_number().over(order), "before": F.lag("payment_status").over(order)})
    retries = paired.where((F.col("place") > 1) & ~is_success("before")).withColumn("decline_code", decline_code("before"))
    policy = load_decline_policy(decline_codes).select("decline_code", "automatic_retry_allowed")
    judged = retries.join(F.broadcast(policy), "decline_code", "left").withColumn("wrong", ~F.coalesce("automatic_retry_allowed", F.lit(False)))
    months = judged.groupBy(F.date_format("payment_timestamp", "yyyy-MM").alias("retry_month")).agg(
        F.count(F.lit(1)).alias("retries"), F.count_if("wrong").alias("false_retries"),
        F.coalesce(F.sum(F.when(F.col("wrong"), F.col("amount"))), F.lit(0)).alias("value"),
        F.count_if(F.col("wrong") & is_success()).alias("false_retry_successes"),
    )
    return months.select(
        "retry_month", "retries", "false_retries", pct_rounded(F.col("false_retries"), F.col("retries"), 2).alias("false_retry_rate_pct"),
        money(F.col("value")).alias("false_retry_amount"), "false_retry_successes",
    )


def run_retry_queue_job(spark: SparkSession, data_dir: str, output_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write ``retry_queue`` and ``retry_quarantine`` in place of those of an earlier run; return the queue."""
    queue, quarantine = retry_work_queue(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "decline_codes"), as_of)
    publish(quarantine, f"{output_dir}/retry_quarantine")
    return publish(queue, f"{output_dir}/retry_queue")


def run_retry_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_retry_queue_job(spark, data_dir, scratch_folder(spark, "retry-queue"))


def run_false_retry_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return false_retries(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "decline_codes"))


_CURRENT = """
with cur as (
  select *, regexp_replace(transaction_id, '-RETRY(-[0-9]+)?$', '') as intent_id from (
    select *, row_number() over (partition by transaction_id
                                 order by payment_timestamp desc nulls last, payment_status desc nulls last, amount desc nulls last,
                                          user_id desc nulls last, issuer_bank desc nulls last, card_brand desc nulls last,
                                          interchange_fee desc nulls last) as rn
    from payments) where rn = 1),
policy as (
  select case when length(trim(decline_code)) < 2 then lpad(trim(decline_code), 2, '0') else trim(decline_code) end as code,
         lower(trim(automatic_retry_allowed)) = 'true' as allowed, recommended_wait_min_minutes as lo, recommended_wait_max_minutes as hi
  from decline_codes)
"""

RETRY_WORK_QUEUE_SQL = _CURRENT + """
, i as (select intent_id, count(*) as attempts, max(payment_timestamp) as last_attempt_time,
               arg_max(row(user_id, amount, issuer_bank, card_brand, payment_status), row(payment_timestamp, transaction_id)) as a
        from cur group by intent_id
        having count(*) filter (where payment_status = '00: Success') = 0 and min(user_id) = max(user_id) and min(amount) = max(amount)),
q as (select *, last_attempt_time + to_minutes(coalesce(lo, 0)::int) as retry_from, last_attempt_time + to_minutes(hi::int) as retry_until,
             (select max(payment_timestamp) from payments) as as_of
      from i join policy on allowed and code = regexp_extract(a[5], '^([0-9A-Z]{2}):', 1))
select intent_id, a[1] as user_id, a[2] as amount, a[3] as issuer_bank, a[4] as card_brand, a[5] as payment_status, attempts,
       last_attempt_time, retry_from, retry_until,
       case when as_of < retry_from then 'waiting' when as_of > retry_until then 'expired' else 'due' end as queue_state
from q
"""

FALSE_RETRY_MONITOR_SQL = _CURRENT + """
, o as (select *, row_number() over w as place, lag(payment_status) over w as before from cur
        window w as (partition by intent_id order by payment_timestamp, transaction_id)),
r as (select strftime(payment_timestamp, '%Y-%m') as retry_month, amount, payment_status,
             not coalesce(allowed, false) as wrong
      from o left join policy on code = regexp_extract(before, '^([0-9A-Z]{2}):', 1)
      where place > 1 and before is distinct from '00: Success')
select retry_month, count(*) as retries, count(*) filter (where wrong) as false_retries,
       ((2 * 10000 * count(*) filter (where wrong) + count(*)) // (2 * count(*))) / 100.0 as false_retry_rate_pct,
       coalesce(sum(amount) filter (where wrong), 0)::decimal(18,2) as false_retry_amount,
       count(*) filter (where wrong and payment_status = '00: Success') as false_retry_successes
from r group by 1
"""
