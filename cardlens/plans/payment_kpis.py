"""Attempt-grain payment reporting: authorization rates, decline pareto, trends, heat maps,
brand profitability, cohorts, segments and slices.

Every row of the attempts table counts (repeated rows included). All aggregates are hash
aggregates with map-side partial aggregation, so a hot key (one aggregator account, one
bank) is combined before the shuffle. Windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.numeric import money, pct, pct_rounded
from cardlens.functions.payments import clock_hour, clean_reason, failed_rows, is_failed, is_success, success_rows, sum_where
from cardlens.operators.ranking import global_positions, ntile_by_position
from cardlens.operators.scalars import with_scalars
from cardlens.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


# ---------------------------------------------------------------- global / bank

def global_auth_rate(payments: DataFrame) -> DataFrame:
    """One row: attempts, successful attempts, authorization rate (2 dp)."""
    agg = payments.agg(F.count(F.lit(1)).alias("Total_Txns"), F.count_if(is_success()).alias("Success_Vol"))
    return agg.select(
        "Total_Txns", "Success_Vol", pct_rounded(F.col("Success_Vol"), F.col("Total_Txns"), 2).alias("Global_Auth_Rate")
    )


GLOBAL_AUTH_RATE_SQL = """
select count(*)::bigint as Total_Txns,
       count(*) filter (where payment_status = '00: Success')::bigint as Success_Vol,
       ((2 * 10000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 100.0 as Global_Auth_Rate
from payments
"""


def bank_auth_rate(payments: DataFrame) -> DataFrame:
    """Attempts and authorization rate (2 dp) per issuer_bank as stored; NULL is its own group."""
    agg = payments.groupBy("issuer_bank").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_success()).alias("ok")
    )
    return agg.select(
        F.col("issuer_bank").alias("Issuer_Bank"),
        F.col("n").alias("Total_Txns_Processed"),
        pct_rounded(F.col("ok"), F.col("n"), 2).alias("Overall_Auth_Rate_Pct"),
    )


BANK_AUTH_RATE_SQL = """
select issuer_bank as Issuer_Bank, count(*)::bigint as Total_Txns_Processed,
       ((2 * 10000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 100.0 as Overall_Auth_Rate_Pct
from payments group by issuer_bank
"""


# ---------------------------------------------------------------- declines

def _with_total(agg: DataFrame, col: str, total_name: str) -> DataFrame:
    """Attach the sum of ``col`` over all rows of a small aggregate as a broadcast scalar."""
    return with_scalars(agg, agg.agg(F.sum(col).alias(total_name)))


def decline_reason_pareto(payments: DataFrame) -> DataFrame:
    """Failed attempts per exact status text and the share of all failures (2 dp)."""
    agg = payments.filter(failed_rows()).groupBy("payment_status").agg(F.count(F.lit(1)).alias("Failure_Count"))
    j = _with_total(agg, "Failure_Count", "all_failed")
    return j.select(
        F.col("payment_status").alias("Error_Reason"),
        "Failure_Count",
        pct_rounded(F.col("Failure_Count"), F.col("all_failed"), 2).alias("Pct_of_Failures"),
    )


DECLINE_REASON_PARETO_SQL = """
with f as (select payment_status, count(*) as c from payments
           where payment_status is not null and payment_status <> '00: Success' group by 1)
select payment_status as Error_Reason, c::bigint as Failure_Count,
       ((2 * 10000 * c + sum(c) over ()) // (2 * sum(c) over ())) / 100.0 as Pct_of_Failures
from f
"""


def decline_reason_cleaning_summary(payments: DataFrame) -> DataFrame:
    """Each raw failed status with its clean reason text and row count."""
    agg = payments.filter(failed_rows()).groupBy("payment_status").agg(F.count(F.lit(1)).alias("Count"))
    return agg.select(
        F.col("payment_status").alias("Original_Raw_Text"),
        clean_reason("payment_status").alias("Clean_Error_Reason"),
        "Count",
    )


DECLINE_REASON_CLEANING_SUMMARY_SQL = """
select payment_status as Original_Raw_Text,
       case when strpos(payment_status, ': ') = 0 then null
            else string_split(payment_status, ': ')[2] end as Clean_Error_Reason,
       count(*)::bigint as Count
from payments where payment_status is not null and payment_status <> '00: Success'
group by payment_status
"""


def failed_value_by_status(payments: DataFrame) -> DataFrame:
    """Failed value and count per status, ranked by value (ties by status ascending)."""
    agg = payments.filter(failed_rows()).groupBy("payment_status").agg(
        F.sum("amount").alias("failed_value"), F.count(F.lit(1)).alias("failed_txns")
    )
    # The window runs over one row per distinct failed status, not over attempts.
    w = Window.orderBy(F.col("failed_value").desc(), F.col("payment_status").asc())
    return agg.select(
        "payment_status",
        money(F.col("failed_value")).alias("failed_value"),
        "failed_txns",
        F.row_number().over(w).cast("int").alias("value_rank"),
    )


FAILED_VALUE_BY_STATUS_SQL = """
select payment_status, sum(amount)::decimal(18,2) as failed_value, count(*)::bigint as failed_txns,
       (row_number() over (order by sum(amount) desc, payment_status asc))::int as value_rank
from payments where payment_status is not null and payment_status <> '00: Success'
group by payment_status
"""


def failed_value_by_day(payments: DataFrame) -> DataFrame:
    """Failed value and count per calendar day having failures."""
    return (
        payments.filter(failed_rows())
        .groupBy(F.to_date("payment_timestamp").alias("txn_date"))
        .agg(money(F.sum("amount")).alias("failed_value"), F.count(F.lit(1)).alias("failed_txns"))
    )


FAILED_VALUE_BY_DAY_SQL = """
select cast(payment_timestamp as date) as txn_date, sum(amount)::decimal(18,2) as failed_value,
       count(*)::bigint as failed_txns
from payments where payment_status is not null and payment_status <> '00: Success' group by 1
"""


def failed_count_by_brand(payments: DataFrame) -> DataFrame:
    """Failed attempts and value per card_brand as stored (NULL its own group)."""
    return (
        payments.filter(failed_rows())
        .groupBy("card_brand")
        .agg(F.count(F.lit(1)).alias("failed_txns"), money(F.sum("amount")).alias("failed_value"))
    )


FAILED_COUNT_BY_BRAND_SQL = """
select card_brand, count(*)::bigint as failed_txns, sum(amount)::decimal(18,2) as failed_value
from payments where payment_status is not null and payment_status <> '00: Success' group by 1
"""


# ---------------------------------------------------------------- time

def daily_auth_rate_trend(payments: DataFrame) -> DataFrame:
    """Daily authorization rate and its mean over this and the two previous days with data (1 dp)."""
    daily = payments.groupBy(F.to_date("payment_timestamp").alias("Txn_Date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_success()).alias("ok")
    )
    daily = daily.withColumn("Daily_Auth_Rate", pct(F.col("ok"), F.col("n")))
    # One row per calendar day: the moving window runs over a few hundred rows.
    w = Window.orderBy("Txn_Date").rowsBetween(-2, 0)
    return daily.select(
        "Txn_Date", "Daily_Auth_Rate", F.round(F.avg("Daily_Auth_Rate").over(w), 1).alias("Rolling_3Day_Avg")
    )


DAILY_AUTH_RATE_TREND_SQL = """
with d as (select cast(payment_timestamp as date) as Txn_Date,
                  100.0 * count(*) filter (where payment_status = '00: Success') / count(*) as Daily_Auth_Rate
           from payments group by 1)
select Txn_Date, Daily_Auth_Rate,
       round(avg(Daily_Auth_Rate) over (order by Txn_Date rows between 2 preceding and current row), 1) as Rolling_3Day_Avg
from d
"""


def hourly_auth_rate(payments: DataFrame) -> DataFrame:
    """Authorization rate (1 dp) per weekday name, hour and issuer bank."""
    agg = payments.groupBy(
        F.date_format("payment_timestamp", "EEEE").alias("Day_Name"),
        F.hour("payment_timestamp").cast("int").alias("Hour_of_Day"),
        F.col("issuer_bank").alias("Issuer_Bank"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_success()).alias("ok"))
    return agg.select("Day_Name", "Hour_of_Day", "Issuer_Bank", pct_rounded(F.col("ok"), F.col("n"), 1).alias("Auth_Rate_Pct"))


HOURLY_AUTH_RATE_SQL = """
select dayname(payment_timestamp) as Day_Name, hour(payment_timestamp)::int as Hour_of_Day, issuer_bank as Issuer_Bank,
       ((2 * 1000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 10.0 as Auth_Rate_Pct
from payments group by 1, 2, 3
"""


# Performance buckets of a bank's clock hour, worst first, with their upper rate bounds.
PERFORMANCE_BUCKETS = [
    ("Critical Outage (<70%)", 0.70),
    ("Warning (70-85%)", 0.85),
    ("Healthy (>85%)", None),
]


def bank_performance_bucket_summary(payments: DataFrame) -> DataFrame:
    """Per non-NULL bank and bucket: clock hours in the bucket and their share of the bank's hours (zeros kept)."""
    hours = (
        payments.filter(F.col("issuer_bank").isNotNull())
        .groupBy("issuer_bank", clock_hour().alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_success()).alias("ok"))
    )
    # Compare ok/n < bound exactly in integers: ok*100 < bound*100*n.
    bucket = F.when(F.col("ok") * 100 < F.col("n") * 70, F.lit(PERFORMANCE_BUCKETS[0][0])).when(
        F.col("ok") * 100 < F.col("n") * 85, F.lit(PERFORMANCE_BUCKETS[1][0])
    ).otherwise(F.lit(PERFORMANCE_BUCKETS[2][0]))
    counts = hours.groupBy("issuer_bank", bucket.alias("Performance_Bucket")).agg(F.count(F.lit(1)).alias("hours"))
    labels = F.array(*[F.lit(b) for b, _ in PERFORMANCE_BUCKETS])
    grid = counts.select("issuer_bank").distinct().withColumn("Performance_Bucket", F.explode(labels))
    dense = grid.join(counts, ["issuer_bank", "Performance_Bucket"], "left").withColumn(
        "Hours_Count", F.coalesce(F.col("hours"), F.lit(0).cast("bigint"))
    )
    bank_hours = dense.groupBy("issuer_bank").agg(F.sum("Hours_Count").alias("bank_hours"))
    return dense.join(bank_hours, "issuer_bank").select(
        F.col("issuer_bank").alias("Issuer_Bank"),
        "Performance_Bucket",
        F.col("Hours_Count").cast("bigint").alias("Hours_Count"),
        pct_rounded(F.col("Hours_Count"), F.col("bank_hours"), 1).alias("Pct_of_Total_Hours"),
    )


BANK_PERFORMANCE_BUCKET_SUMMARY_SQL = """
with h as (select issuer_bank, date_trunc('hour', payment_timestamp) as hr, count(*) as n,
                  count(*) filter (where payment_status = '00: Success') as ok
           from payments where issuer_bank is not null group by 1, 2),
b as (select issuer_bank, case when ok * 100 < n * 70 then 'Critical Outage (<70%)'
                               when ok * 100 < n * 85 then 'Warning (70-85%)' else 'Healthy (>85%)' end as bucket
      from h),
c as (select issuer_bank, bucket, count(*) as hours from b group by 1, 2),
g as (select distinct issuer_bank, l.bucket from c,
      (values ('Critical Outage (<70%)'), ('Warning (70-85%)'), ('Healthy (>85%)')) l(bucket)),
d as (select g.issuer_bank, g.bucket, coalesce(c.hours, 0) as hours from g left join c using (issuer_bank, bucket))
select issuer_bank as Issuer_Bank, bucket as Performance_Bucket, hours::bigint as Hours_Count,
       ((2 * 1000 * hours + sum(hours) over (partition by issuer_bank)) // (2 * sum(hours) over (partition by issuer_bank))) / 10.0
         as Pct_of_Total_Hours
from d
"""


def bank_hour_outage_alerts(payments: DataFrame) -> DataFrame:
    """Clock hours of a non-NULL bank whose authorization rate is under the outage bound.

    One row per alerting (bank, hour) with attempts, successes, failures, the rate (1 dp)
    and the failed value lost in that hour, for paging on issuer outages. One aggregate
    by (bank, hour) with map-side combining; the bound compares integers exactly.
    """
    bound = int(round(PERFORMANCE_BUCKETS[0][1] * 100))
    hours = (
        payments.filter(F.col("issuer_bank").isNotNull())
        .groupBy("issuer_bank", clock_hour().alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_success()).alias("ok"),
            F.count_if(is_failed()).alias("failed"),
            sum_where(is_failed(), F.col("amount")).alias("failed_value"),
        )
    )
    return hours.filter(F.col("ok") * 100 < F.col("n") * bound).select(
        F.col("issuer_bank").alias("Issuer_Bank"),
        F.col("hour_start").alias("Hour_Start"),
        F.col("n").alias("Total_Txns"),
        F.col("ok").alias("Success_Vol"),
        F.col("failed").alias("Failed_Vol"),
        pct_rounded(F.col("ok"), F.col("n"), 1).alias("Auth_Rate_Pct"),
        money(F.col("failed_value")).alias("Failed_Value"),
    )


BANK_HOUR_OUTAGE_ALERTS_SQL = """
select issuer_bank as Issuer_Bank, date_trunc('hour', payment_timestamp) as Hour_Start, count(*)::bigint as Total_Txns,
       count(*) filter (where payment_status = '00: Success')::bigint as Success_Vol,
       count(*) filter (where payment_status <> '00: Success')::bigint as Failed_Vol,
       ((2 * 1000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 10.0 as Auth_Rate_Pct,
       coalesce(sum(amount) filter (where payment_status <> '00: Success'), 0)::decimal(18,2) as Failed_Value
from payments where issuer_bank is not null group by 1, 2
having count(*) filter (where payment_status = '00: Success') * 100 < count(*) * 70
"""


def weekend_activity_analysis(payments: DataFrame) -> DataFrame:
    """Weekend (Saturday, Sunday) against weekday: volume, mean ticket (2 dp) and auth rate (1 dp)."""
    seg = F.when(F.dayofweek("payment_timestamp").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    agg = payments.groupBy(seg.alias("Time_Segment")).agg(
        F.count(F.lit(1)).alias("Total_Txns"), F.sum("amount").alias("amt"), F.count_if(is_success()).alias("ok")
    )
    return agg.select(
        "Time_Segment",
        "Total_Txns",
        money(F.col("amt") / F.col("Total_Txns")).alias("Avg_Ticket_Size"),
        pct_rounded(F.col("ok"), F.col("Total_Txns"), 1).alias("Auth_Rate_Pct"),
    )


WEEKEND_ACTIVITY_ANALYSIS_SQL = """
select case when dayofweek(payment_timestamp) in (0, 6) then 'Weekend' else 'Weekday' end as Time_Segment,
       count(*)::bigint as Total_Txns,
       (((2 * sum(amount * 100)::hugeint + count(*)) // (2 * count(*))) / 100.0)::decimal(18,2) as Avg_Ticket_Size,
       ((2 * 1000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 10.0 as Auth_Rate_Pct
from payments group by 1
"""


def cohort_failure_rate(payments: DataFrame) -> DataFrame:
    """Attempts and failure rate (1 dp) per cohort month of each user's first attempt.

    Users are aggregated first (one row per user, partial aggregation absorbs a hot account),
    so no per-row window over a user partition is needed.
    """
    users = payments.groupBy("user_id").agg(
        F.min("payment_timestamp").alias("first_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_failed()).alias("failed"),
    )
    agg = users.groupBy(F.date_format("first_ts", "yyyy-MM").alias("Cohort_Month")).agg(
        F.sum("n").alias("Total_Txns"), F.sum("failed").alias("failed")
    )
    return agg.select(
        "Cohort_Month",
        F.col("Total_Txns").cast("bigint").alias("Total_Txns"),
        pct_rounded(F.col("failed"), F.col("Total_Txns"), 1).alias("Failure_Rate_Pct"),
    )


COHORT_FAILURE_RATE_SQL = """
with u as (select user_id, min(payment_timestamp) as first_ts, count(*) as n,
                  count(*) filter (where payment_status is not null and payment_status <> '00: Success') as failed
           from payments group by 1)
select strftime(first_ts, '%Y-%m') as Cohort_Month, sum(n)::bigint as Total_Txns,
       ((2 * 1000 * sum(failed) + sum(n)) // (2 * sum(n))) / 10.0 as Failure_Rate_Pct
from u group by 1
"""


def high_maintenance_users(payments: DataFrame, min_failures: int = 5, top_n: int = 10) -> DataFrame:
    """The ``top_n`` users with the most failed attempts among those with at least ``min_failures``."""
    agg = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("Total_Attempts"), F.count_if(is_failed()).alias("Failure_Count")
    )
    top = agg.filter(F.col("Failure_Count") >= min_failures).orderBy(
        F.col("Failure_Count").desc(), F.col("user_id").asc()
    ).limit(top_n)
    return top.select(
        F.col("user_id").alias("User_ID"),
        "Total_Attempts",
        "Failure_Count",
        pct_rounded(F.col("Failure_Count"), F.col("Total_Attempts"), 1).alias("User_Failure_Rate"),
    )


HIGH_MAINTENANCE_USERS_SQL = """
with u as (select user_id, count(*) as n,
                  count(*) filter (where payment_status is not null and payment_status <> '00: Success') as f
           from payments group by 1 having f >= 5 order by f desc, user_id asc limit 10)
select user_id as User_ID, n::bigint as Total_Attempts, f::bigint as Failure_Count,
       ((2 * 1000 * f + n) // (2 * n)) / 10.0 as User_Failure_Rate
from u
"""


# ---------------------------------------------------------------- profitability

# Processing fee schedule per card brand: (brand, percentage fee, fixed fee).
FEE_SCHEDULE = [
    ("Amex", "0.029", "0.30"),
    ("Visa", "0.015", "0.10"),
    ("Mastercard", "0.015", "0.10"),
]


def fee_schedule(spark: SparkSession) -> DataFrame:
    """The fee dimension (three rows) as an inline relation."""
    rows = [(b, p, f) for b, p, f in FEE_SCHEDULE]
    df = spark.createDataFrame(rows, "card_brand string, pct_fee string, fixed_fee string")
    return df.select(
        "card_brand", F.col("pct_fee").cast("decimal(6,4)").alias("pct_fee"), F.col("fixed_fee").cast("decimal(6,2)").alias("fixed_fee")
    )


def card_brand_profitability(payments: DataFrame, fees: DataFrame | None = None) -> DataFrame:
    """Successful volume, fees, net profit and margin per card brand under the fee schedule."""
    fees = fees if fees is not None else fee_schedule(payments.sparkSession)
    ok = payments.filter(success_rows()).select("card_brand", "amount")
    j = ok.join(F.broadcast(fees), "card_brand", "left")
    fee = F.col("amount") * F.col("pct_fee") + F.col("fixed_fee")
    agg = j.groupBy("card_brand").agg(
        F.sum("amount").alias("gross"), F.sum(fee).alias("fees"), F.sum(F.col("amount") - fee).alias("net")
    )
    return agg.select(
        F.col("card_brand").alias("Card_Brand"),
        money(F.col("gross")).alias("Gross_TPV"),
        money(F.col("fees")).alias("Total_Fees"),
        money(F.col("net")).alias("Net_Profit"),
        F.round(F.try_divide(F.col("net") * 100, F.col("gross")), 2).cast("double").alias("Margin_Pct"),
    )


CARD_BRAND_PROFITABILITY_SQL = """
with fees(card_brand, pct_fee, fixed_fee) as (
  values ('Amex', 0.029::decimal(6,4), 0.30::decimal(6,2)), ('Visa', 0.015, 0.10), ('Mastercard', 0.015, 0.10)),
j as (select p.card_brand, p.amount, p.amount * f.pct_fee + f.fixed_fee as fee
      from payments p left join fees f on p.card_brand = f.card_brand where p.payment_status = '00: Success')
select card_brand as Card_Brand, sum(amount)::decimal(18,2) as Gross_TPV, round(sum(fee), 2)::decimal(18,2) as Total_Fees,
       round(sum(amount - fee), 2)::decimal(18,2) as Net_Profit,
       round(sum(amount - fee)::decimal(38,6) * 100 / sum(amount), 2)::double as Margin_Pct
from j group by card_brand
"""


# ---------------------------------------------------------------- daily / bank marts

def mart_payment_kpis(payments: DataFrame) -> DataFrame:
    """Daily reporting mart: volumes, auth rate (2 dp), total value and failed value pool."""
    daily = payments.groupBy(F.to_date("payment_timestamp").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(is_success()).alias("success_txns"),
        F.count_if(is_failed()).alias("failed_txns"),
        F.sum("amount").alias("total_amount"),
        sum_where(is_failed(), "amount").alias("failed_amount_pool"),
    )
    return daily_kpi_columns(daily)


def daily_kpi_columns(daily: DataFrame) -> DataFrame:
    """Final projection of the daily mart from per-day counts and sums."""
    return daily.select(
        "report_date",
        F.date_format("report_date", "yyyy-MM-dd").alias("report_date_label"),
        F.col("total_txns").cast("bigint").alias("total_txns"),
        F.col("success_txns").cast("bigint").alias("success_txns"),
        F.col("failed_txns").cast("bigint").alias("failed_txns"),
        pct_rounded(F.col("success_txns"), F.col("total_txns"), 2).alias("auth_rate_pct"),
        money(F.col("total_amount")).alias("total_amount"),
        money(F.col("failed_amount_pool")).alias("failed_amount_pool"),
    )


MART_PAYMENT_KPIS_SQL = """
select cast(payment_timestamp as date) as report_date, strftime(cast(payment_timestamp as date), '%Y-%m-%d') as report_date_label,
       count(*)::bigint as total_txns,
       count(*) filter (where payment_status = '00: Success')::bigint as success_txns,
       count(*) filter (where payment_status is not null and payment_status <> '00: Success')::bigint as failed_txns,
       ((2 * 10000 * count(*) filter (where payment_status = '00: Success') + count(*)) // (2 * count(*))) / 100.0 as auth_rate_pct,
       sum(amount)::decimal(18,2) as total_amount,
       coalesce(sum(amount) filter (where payment_status is not null and payment_status <> '00: Success'), 0)::decimal(18,2)
         as failed_amount_pool
from payments group by 1
"""


def mart_bank_auth_performance(payments: DataFrame) -> DataFrame:
    """Per-bank mart with volumes, rates (2 dp), failed value and the bank's top decline status.

    One scan and one shuffle of attempts: they are aggregated per (bank, status); a window
    per bank over that small aggregate gives the bank totals and ranks the bank's failed
    statuses (count, then amount, then status), and the first row per bank is kept.
    """
    per_status = payments.groupBy("issuer_bank", "payment_status").agg(
        F.count(F.lit(1)).alias("c"), F.sum("amount").alias("a")
    )
    failed = is_failed("payment_status")
    candidate = (failed & F.col("issuer_bank").isNotNull()).cast("int")
    bank_w = Window.partitionBy("issuer_bank")
    rank_w = Window.partitionBy("issuer_bank").orderBy(
        candidate.desc(), F.col("c").desc(), F.col("a").desc(), F.col("payment_status").asc()
    )
    ranked = per_status.select(
        "*",
        candidate.alias("cand"),
        F.sum("c").over(bank_w).alias("total_txns"),
        F.sum(F.when(is_success("payment_status"), F.col("c")).otherwise(F.lit(0))).over(bank_w).alias("success_txns"),
        F.sum(F.when(failed, F.col("c")).otherwise(F.lit(0))).over(bank_w).alias("failed_txns"),
        F.sum("a").over(bank_w).alias("total_amount"),
        F.sum(F.when(failed, F.col("a")).otherwise(F.lit(0))).over(bank_w).alias("failed_amount_pool"),
        F.row_number().over(rank_w).alias("rn"),
    ).filter(F.col("rn") == 1)
    return ranked.select(
        "issuer_bank",
        F.col("total_txns").cast("bigint").alias("total_txns"),
        F.col("success_txns").cast("bigint").alias("success_txns"),
        F.col("failed_txns").cast("bigint").alias("failed_txns"),
        pct_rounded(F.col("success_txns"), F.col("total_txns"), 2).alias("auth_rate_pct"),
        pct_rounded(F.col("failed_txns"), F.col("total_txns"), 2).alias("failure_rate_pct"),
        money(F.col("total_amount")).alias("total_amount"),
        money(F.col("failed_amount_pool")).alias("failed_amount_pool"),
        F.when(F.col("cand") == 1, F.col("payment_status")).alias("top_decline_reason"),
        F.when(F.col("cand") == 1, F.col("c")).cast("bigint").alias("top_decline_txns"),
    )


MART_BANK_AUTH_PERFORMANCE_SQL = """
with k as (select issuer_bank, count(*) as total_txns,
                  count(*) filter (where payment_status = '00: Success') as success_txns,
                  count(*) filter (where payment_status is not null and payment_status <> '00: Success') as failed_txns,
                  sum(amount) as total_amount,
                  coalesce(sum(amount) filter (where payment_status is not null and payment_status <> '00: Success'), 0) as failed_amount_pool
           from payments group by 1),
s as (select issuer_bank, payment_status, count(*) as c,
             row_number() over (partition by issuer_bank order by count(*) desc, sum(amount) desc, payment_status asc) as rn
      from payments where payment_status is not null and payment_status <> '00: Success' and issuer_bank is not null
      group by 1, 2)
select k.issuer_bank, total_txns::bigint as total_txns, success_txns::bigint as success_txns, failed_txns::bigint as failed_txns,
       ((2 * 10000 * success_txns + total_txns) // (2 * total_txns)) / 100.0 as auth_rate_pct,
       ((2 * 10000 * failed_txns + total_txns) // (2 * total_txns)) / 100.0 as failure_rate_pct,
       total_amount::decimal(18,2) as total_amount, failed_amount_pool::decimal(18,2) as failed_amount_pool,
       s.payment_status as top_decline_reason, s.c::bigint as top_decline_txns
from k left join s on k.issuer_bank = s.issuer_bank and s.rn = 1
"""


def payment_kpis_by_dimension(payments: DataFrame) -> DataFrame:
    """Headline measures per (issuer_bank, card_brand) plus one grand-total row (``is_total``).

    One grouping-sets aggregate computes detail and total in a single pass.
    """
    agg = payments.groupingSets(
        [["issuer_bank", "card_brand"], []], "issuer_bank", "card_brand"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(is_success()).alias("success_txns"),
        F.count_if(is_failed()).alias("failed_txns"),
        F.sum("amount").alias("payment_value"),
        sum_where(is_failed(), "amount").alias("failed_value"),
    )
    return agg.select(
        "issuer_bank",
        "card_brand",
        (F.col("gid") > 0).alias("is_total"),
        "total_txns",
        "success_txns",
        "failed_txns",
        pct(F.col("success_txns"), F.col("total_txns")).alias("auth_rate_pct"),
        pct(F.col("failed_txns"), F.col("total_txns")).alias("failure_rate_pct"),
        money(F.col("payment_value")).alias("payment_value"),
        money(F.col("failed_value")).alias("failed_value"),
    )


PAYMENT_KPIS_BY_DIMENSION_SQL = """
select issuer_bank, card_brand, grouping(issuer_bank, card_brand) > 0 as is_total,
       count(*)::bigint as total_txns,
       count(*) filter (where payment_status = '00: Success')::bigint as success_txns,
       count(*) filter (where payment_status is not null and payment_status <> '00: Success')::bigint as failed_txns,
       100.0 * count(*) filter (where payment_status = '00: Success') / count(*) as auth_rate_pct,
       100.0 * count(*) filter (where payment_status is not null and payment_status <> '00: Success') / count(*) as failure_rate_pct,
       sum(amount)::decimal(18,2) as payment_value,
       coalesce(sum(amount) filter (where payment_status is not null and payment_status <> '00: Success'), 0)::decimal(18,2) as failed_value
from payments group by grouping sets ((issuer_bank, card_brand), ())
"""


# ---------------------------------------------------------------- segments

# Customer segment by the sum of three quartile scores (3..12): lower bound and name.
SEGMENTS = [(11, "Champion"), (8, "Loyal"), (5, "Potential Loyalist"), (None, "At Risk")]


def customer_segments(payments: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Users with successful payments, segmented by recency, frequency and money quartiles.

    Each quartile is a global NTILE(4) computed from a range-partitioned position, so no
    step gathers all users into one partition.
    """
    users = payments.filter(success_rows()).groupBy("user_id").agg(
        F.max("payment_timestamp").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    scored, n = users, 0
    for m in ["recency", "frequency", "monetary"]:
        scored, n = global_positions(scored, [F.col(m).asc(), F.col("user_id").asc()], f"pos_{m}", num_partitions)
    score = (
        ntile_by_position(F.col("pos_recency"), n, 4)
        + ntile_by_position(F.col("pos_frequency"), n, 4)
        + ntile_by_position(F.col("pos_monetary"), n, 4)
    )
    seg = F.when(score >= 11, "Champion").when(score >= 8, "Loyal").when(score >= 5, "Potential Loyalist").otherwise("At Risk")
    counts = scored.groupBy(seg.alias("Customer_Segment")).agg(F.count(F.lit(1)).alias("User_Count"))
    return counts.select(
        "Customer_Segment", "User_Count", pct_rounded(F.col("User_Count"), F.lit(n), 1).alias("Pct_of_Total")
    )


CUSTOMER_SEGMENTS_SQL = """
with u as (select user_id, max(payment_timestamp) as r, count(*) as f, sum(amount) as m
           from payments where payment_status = '00: Success' group by 1),
q as (select user_id,
             ntile(4) over (order by r, user_id) + ntile(4) over (order by f, user_id) + ntile(4) over (order by m, user_id) as s
      from u),
g as (select case when s >= 11 then 'Champion' when s >= 8 then 'Loyal' when s >= 5 then 'Potential Loyalist'
                  else 'At Risk' end as Customer_Segment, count(*) as c from q group by 1)
select Customer_Segment, c::bigint as User_Count,
       ((2 * 1000 * c + sum(c) over ()) // (2 * sum(c) over ())) / 10.0 as Pct_of_Total
from g
"""


# ---------------------------------------------------------------- quality

def duplicate_transaction_ids(payments: DataFrame) -> DataFrame:
    """Transaction ids found in two or more attempt rows, with their row counts."""
    return (
        payments.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


DUPLICATE_TRANSACTION_IDS_SQL = """
select transaction_id, count(*)::bigint as duplicate_count from payments group by 1 having count(*) > 1
"""


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def run_global_auth_rate(spark, data_dir):
    return global_auth_rate(_payments(spark, data_dir))


def run_bank_auth_rate(spark, data_dir):
    return bank_auth_rate(_payments(spark, data_dir))


def run_decline_reason_pareto(spark, data_dir):
    return decline_reason_pareto(_payments(spark, data_dir))


def run_decline_reason_cleaning_summary(spark, data_dir):
    return decline_reason_cleaning_summary(_payments(spark, data_dir))


def run_daily_auth_rate_trend(spark, data_dir):
    return daily_auth_rate_trend(_payments(spark, data_dir))


def run_hourly_auth_rate(spark, data_dir):
    return hourly_auth_rate(_payments(spark, data_dir))


def run_bank_performance_bucket_summary(spark, data_dir):
    return bank_performance_bucket_summary(_payments(spark, data_dir))


def run_bank_hour_outage_alerts(spark, data_dir):
    return bank_hour_outage_alerts(_payments(spark, data_dir))


def run_card_brand_profitability(spark, data_dir):
    return card_brand_profitability(_payments(spark, data_dir))


def run_customer_segments(spark, data_dir):
    return customer_segments(_payments(spark, data_dir))


def run_cohort_failure_rate(spark, data_dir):
    return cohort_failure_rate(_payments(spark, data_dir))


def run_high_maintenance_users(spark, data_dir):
    return high_maintenance_users(_payments(spark, data_dir))


def run_weekend_activity_analysis(spark, data_dir):
    return weekend_activity_analysis(_payments(spark, data_dir))


def run_mart_payment_kpis(spark, data_dir):
    return mart_payment_kpis(_payments(spark, data_dir))


def run_mart_bank_auth_performance(spark, data_dir):
    return mart_bank_auth_performance(_payments(spark, data_dir))


def run_payment_kpis_by_dimension(spark, data_dir):
    return payment_kpis_by_dimension(_payments(spark, data_dir))


def run_failed_value_by_status(spark, data_dir):
    return failed_value_by_status(_payments(spark, data_dir))


def run_failed_value_by_day(spark, data_dir):
    return failed_value_by_day(_payments(spark, data_dir))


def run_failed_count_by_brand(spark, data_dir):
    return failed_count_by_brand(_payments(spark, data_dir))


def run_duplicate_transaction_ids(spark, data_dir):
    return duplicate_transaction_ids(_payments(spark, data_dir))
