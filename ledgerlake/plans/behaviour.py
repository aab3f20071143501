"""What customers do next: trading around a contact, and lapsing within a year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.ordering import in_fixed_layout
from ledgerlake.operators.staging import materialize
from ledgerlake.plans import warehouse as W

#: Instruments of one customer that one task pairs with the customer's others.
DEALT_INSTRUMENTS = 1000
LAPSE_FEATURES = ["operations", "months", "last_day", "late_operations", "earlier_operations"]


def _holders(bridge: DataFrame) -> DataFrame:
    return bridge.select("account_id", "customer_id").distinct()


def trade_days(fact_transaction: DataFrame, bridge: DataFrame) -> DataFrame:
    """The days (since 1970) on which each customer traded an instrument on any account."""
    return (
        fact_transaction.filter(F.col("instrument_id") != W.UNKNOWN_INSTRUMENT_ID)
        .select("account_id", C.day_number("date_key").alias("day")).filter("day is not null").distinct()
        .join(_holders(bridge), "account_id").select("customer_id", "day").distinct()
    )


def contact_to_trade(
    fact_interaction: DataFrame, fact_transaction: DataFrame, bridge: DataFrame, days: int = 30
) -> DataFrame:
    """Per kind of contact, how many had a trade by the customer in the ``days`` before and after.

    The day of the contact counts for neither. Trades and contacts are reduced to
    one row per customer, day and kind before they meet in a window over each
    customer's days.
    """
    contacts = (
        fact_interaction.select("customer_id", "activity_code", C.day_number("date_key").alias("day"))
        .filter("day is not null").groupBy("customer_id", "activity_code", "day").agg(F.count("*").alias("n"))
    )
    traded = trade_days(fact_transaction, bridge)
    events = contacts.withColumn("trade", F.lit(None).cast("int")).unionByName(
        traded.withColumn("trade", F.col("day")), allowMissingColumns=True
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    seen = events.withColumns(
        {
            "before": F.max("trade").over(order.rangeBetween(-days, -1)),
            "after": F.min("trade").over(order.rangeBetween(1, days)),
        }
    ).filter("n is not null")
    followed = F.sum(F.when(F.col("after").isNotNull(), F.col("n")).otherwise(0))
    return seen.groupBy("activity_code").agg(
        F.sum("n").alias("interaction_count"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("n")).otherwise(0)).alias("traded_before"),
        followed.alias("traded_after"),
        F.try_divide(F.sum(F.col("n") * (F.col("after") - F.col("day"))), followed).cast("double").alias("avg_days_to_trade"),
    )


def customer_years(fact_transaction: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per customer and year with an operation: how many, in how many months, the last day, and how many late in the year."""
    day = C.real_day("date_key")
    monthly = (
        fact_transaction.select("account_id", day.alias("day")).filter("day is not null")
        .groupBy("account_id", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.count("*").alias("n"), F.max(F.dayofyear("day")).alias("last_day"))
    )
    return monthly.join(_holders(bridge), "account_id").groupBy("customer_id", "year").agg(
        F.log1p(F.sum("n")).alias("operations"),
        F.size(F.collect_set("month")).cast("double").alias("months"),
        (F.max("last_day") / 366).alias("last_day"),
        F.log1p(F.sum(F.when(F.col("month") > 9, F.col("n")).otherwise(0))).alias("late_operations"),
    )


def _active(years: DataFrame, year: int) -> DataFrame:
    """Customers with an operation in ``year``, as known at its end."""
    earlier = years.filter(F.col("year") == year - 1).select("customer_id", F.col("operations").alias("earlier_operations"))
    return (
        years.filter(F.col("year") == year).join(earlier, "customer_id", "left").fillna(0.0, ["earlier_operations"])
        .select("customer_id", *LAPSE_FEATURES)
    )


def _with_outcome(active: DataFrame, years: DataFrame, following: int) -> DataFrame:
    """Add ``lapsed``: 1 for customers without an operation in the year ``following``."""
    stayed = years.filter(F.col("year") == following).select("customer_id", F.lit(0).alias("stayed"))
    return active.join(stayed, "customer_id", "left").withColumn("lapsed", F.coalesce("stayed", F.lit(1))).drop("stayed")


def lapse_forecast(fact_transaction: DataFrame, bridge: DataFrame, last_year: int) -> DataFrame:
    """Each active customer's chance of having no operation in the next year, for ``last_year`` and the year before.

    A year's forecast learns from the customers of the year before it and from what
    they did in it, so nothing dated later can reach it. ``lapsed`` is the outcome,
    null for ``last_year``, whose following year isn't recorded.
    """
    years = materialize(customer_years(fact_transaction, bridge))
    parts = []
    for year in (last_year - 1, last_year):
        active = _active(years, year)
        scored = _with_chance(active, _with_outcome(_active(years, year - 1), years, year))
        if year < last_year:
            scored = _with_outcome(scored, years, year + 1)
        else:
            scored = scored.withColumn("lapsed", F.lit(None).cast("int"))
        parts.append(scored.select(F.lit(year).alias("snapshot_year"), "customer_id", "lapsed", "lapse_prob"))
    return parts[0].unionByName(parts[1])


def _with_chance(active: DataFrame, past: DataFrame) -> DataFrame:
    """Add ``lapse_prob`` by a logistic regression on ``past``; its plain share, or 0.5, if one outcome is missing."""
    past = materialize(in_fixed_layout(past, "customer_id"))
    share = past.agg(F.avg("lapsed")).first()[0]
    if share in (None, 0.0, 1.0):
        return active.withColumn("lapse_prob", F.lit(0.5 if share is None else share))
    features = VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="lapsed", regParam=0.001).fit(features.transform(past))
    scored = model.transform(features.transform(active))
    return scored.withColumn("lapse_prob", vector_to_array("probability")[1])


# ---------------------------------------------------------------------------
def instruments_traded_together(fact_transaction: DataFrame, bridge: DataFrame, least: int = 10) -> DataFrame:
    """Pairs of instruments that at least ``least`` customers trade both, and how far that exceeds chance.

    ``lift`` is 1 where trading one says nothing about the other. Instruments with
    fewer customers can't be in a pair and go first. The instruments of a
    customer who trades very many are dealt out, so that no task pairs them all.
    """
    trades = fact_transaction.filter(F.col("instrument_id") != W.UNKNOWN_INSTRUMENT_ID)
    traded = materialize(
        trades.select("account_id", "instrument_id").distinct()
        .join(_holders(bridge), "account_id").select("customer_id", "instrument_id").distinct()
    )
    customers = traded.select("customer_id").distinct().count()
    reach = materialize(traded.groupBy("instrument_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= least))
    parts = F.ceil(F.count("*").over(Window.partitionBy("customer_id")) / DEALT_INSTRUMENTS).cast("int")
    dealt = traded.join(reach, "instrument_id", "left_semi").withColumn("parts", parts)
    first = dealt.select("customer_id", F.pmod(F.xxhash64("instrument_id"), "parts").cast("int").alias("part"), F.col("instrument_id").alias("instrument_a"))
    second = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("instrument_id").alias("instrument_b"))
    pairs = (
        first.join(second, ["customer_id", "part"]).where("instrument_a < instrument_b")
        .groupBy("instrument_a", "instrument_b").agg(F.count("*").alias("customers_both")).where(F.col("customers_both") >= least)
    )
    for side in "ab":
        pairs = pairs.join(reach.toDF(f"instrument_{side}", f"customers_{side}"), f"instrument_{side}")
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.select(
        "instrument_a", "instrument_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both").cast("double") * customers / chance).alias("lift"),
    )


# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builder with it.

_REAL_DAY_SQL = "CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN try_strptime(date_key, '%Y%m%d')::DATE END"

CONTACT_TO_TRADE_SQL = (
    "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL, W.FACT_INTERACTION_CTE_SQL]) + f""",
contacted AS (
  SELECT row_number() OVER () AS n, customer_id, activity_code, {_REAL_DAY_SQL} AS day FROM fact_interaction
),
traded AS (
  SELECT DISTINCT b.customer_id, {_REAL_DAY_SQL} AS day
  FROM fact_transaction t JOIN bridge b ON t.account_id = b.account_id WHERE t.instrument_id <> 'UNCONNU'
),
seen AS (
  SELECT c.n, c.activity_code, count(t.day) FILTER (WHERE t.day < c.day) AS before,
         min(t.day - c.day) FILTER (WHERE t.day > c.day) AS wait
  FROM contacted c LEFT JOIN traded t
    ON c.customer_id = t.customer_id AND t.day BETWEEN c.day - 30 AND c.day + 30
  WHERE c.day IS NOT NULL GROUP BY c.n, c.activity_code
)
SELECT activity_code, count(*) AS interaction_count, count(*) FILTER (WHERE before > 0) AS traded_before,
       count(wait) AS traded_after, avg(wait) AS avg_days_to_trade
FROM seen GROUP BY activity_code"""
)

INSTRUMENTS_TRADED_TOGETHER_SQL = (
    "WITH " + ",".join([W.BRIDGE_CTE_SQL, W.FACT_TRANSACTION_CTE_SQL]) + f""",
traded AS (
  SELECT DISTINCT b.customer_id, t.instrument_id FROM fact_transaction t JOIN bridge b USING (account_id)
  WHERE t.instrument_id <> '{W.UNKNOWN_INSTRUMENT_ID}'
), reach AS (
  SELECT instrument_id, count(*) AS customers FROM traded GROUP BY instrument_id
), pairs AS (
  SELECT a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, count(*) AS customers_both
  FROM traded a JOIN traded b ON a.customer_id = b.customer_id AND a.instrument_id < b.instrument_id
  GROUP BY ALL HAVING count(*) >= 10
)
SELECT instrument_a, instrument_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       customers_both::DOUBLE * (SELECT count(DISTINCT customer_id) FROM traded) / (a.customers::DOUBLE * b.customers) AS lift
FROM pairs JOIN reach a ON a.instrument_id = instrument_a JOIN reach b ON b.instrument_id = instrument_b
"""
)
