"""Previous / next row of the same key, with a busy key spread over many tasks.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task. Here the window also ends with each
clock hour, so the rows are shuffled once, by key and hour. The first row of an hour has its neighbour in an earlier
one: the last row of each hour is found by an aggregate, handed on to the key's next hour in use, and takes part in that
hour's window as one more row. A key has at most one such row an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(time: Column) -> Column:
    """Hours since 1970 of a time without a zone."""
    return F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)


def with_neighbor(
    df: DataFrame, key: str, order: list[str], columns: list[str], later: bool = True, prefix: str = "next_", span: Column | None = None
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value in the next row (``later`` false: the one before) of the same
    ``key`` in ascending ``order``, NULLs first; NULL when there is none. Rows with a NULL key are neighbours of each other.

    ``span`` groups rows that one task may hold; it must not fall along ``order``. By default it is the hour of the first
    order column.
    """
    span = hour_number(F.col(order[0])) if span is None else span
    rows = df.withColumn("_span", span)
    value = F.struct(*columns)
    edge = F.min if later else F.max
    edges = rows.groupBy(key, "_span").agg(edge(F.struct(*order, value.alias("_value"))).alias("_edge"))
    beyond = F.lead if later else F.lag
    spans = Window.partitionBy(key).orderBy(F.col("_span").asc_nulls_first())
    handed_on = edges.select(key, "_span", beyond("_edge._value").over(spans).alias("_handed_on")).where("_handed_on is not null")
    handed_on_place = F.col("_handed_on").isNotNull()
    place = handed_on_place.asc() if later else handed_on_place.desc()
    within = Window.partitionBy(key, "_span").orderBy(place, *[F.col(c).asc_nulls_first() for c in order])
    found = (
        rows.unionByName(handed_on, allowMissingColumns=True)
        .withColumn("_neighbor", beyond(F.coalesce("_handed_on", value)).over(within))
        .where("_handed_on is null")
    )
    return found.select(*df.columns, *[F.col(f"_neighbor.{c}").alias(prefix + c) for c in columns])
