"""What an account was in any month, and operations out of line with its past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.staging import materialize, sent_if_small
from ledgerlake.plans import warehouse as W

STATE_COLUMNS = ["product_code", "account_state", "is_open", "is_pledged"]
#: Up to this many account-days (some 50 MB) are sent to all tasks, so that operations need no shuffle.
BROADCAST_DAYS = 1_000_000


def account_state_periods(account_history: DataFrame) -> DataFrame:
    """Monthly snapshots as periods in which nothing changed.

    A value that a month doesn't report carries over from the nearest earlier month
    that does. ``valid_to`` is the first month of the next period, null while the
    period lasts; months without a snapshot don't end a period. An account has one
    row per month after the first step, so its window stays small.
    """
    reported = [F.max(F.nullif(F.col(c), F.lit(C.NULL_TOKEN))).alias(c) for c in STATE_COLUMNS]
    months = account_history.groupBy(F.col("account_code").alias("account_id"), "year_month").agg(*reported)
    order = Window.partitionBy("account_id").orderBy("year_month")
    known = months.withColumns({c: F.last(c, ignorenulls=True).over(order) for c in STATE_COLUMNS})
    state = F.struct(*STATE_COLUMNS)
    starts = F.when(state.eqNullSafe(F.lag(state).over(order)), 0).otherwise(1)
    runs = known.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    periods = runs.groupBy("account_id", "_run").agg(
        F.min("year_month").alias("valid_from"),
        *[F.first(c).alias(c) for c in STATE_COLUMNS],
        F.count("*").alias("snapshot_months"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("_run"))
    return periods.select("account_id", "valid_from", following.alias("valid_to"), *STATE_COLUMNS, "snapshot_months")


def unusual_operations(fact_transaction: DataFrame, times: int = 10, least: int = 10, days: int = 365) -> DataFrame:
    """Operations more than ``times`` as large as the account's mean over the ``days`` before.

    Only past days count, so a later booking never changes a verdict, and an
    account needs ``least`` past operations to be judged. Amounts are summed per
    account and day first: the window sees days, not operations, also for an
    account that books a tenth of all of them.
    """
    size = F.abs("gross_amount")
    rows = fact_transaction.withColumn("_day", C.day_number("date_key")).filter(
        F.col("_day").isNotNull() & (F.col("gross_amount") != 0)
    )
    daily = rows.groupBy("account_id", "_day").agg(
        F.count("*").alias("_n"), F.sum(size).alias("_total"), F.max(size).alias("_largest")
    )
    past = Window.partitionBy("account_id").orderBy("_day").rangeBetween(-days, -1)

    def exceeds(amount: F.Column) -> F.Column:
        return amount * F.col("baseline_count").cast("decimal(18,0)") > F.col("_past") * times

    eventful = (
        daily.withColumns(
            {"baseline_count": F.sum("_n").over(past), "_past": F.sum("_total").over(past).cast(C.MONEY_SUM)}
        )
        .filter((F.col("baseline_count") >= least) & exceeds(F.col("_largest")))
        .select("account_id", "_day", "baseline_count", "_past")
    )
    eventful = sent_if_small(materialize(eventful), BROADCAST_DAYS)
    return rows.join(eventful, ["account_id", "_day"]).filter(exceeds(size)).select(
        "account_id", "operation_code", "date_key", "instrument_id", "gross_amount", "baseline_count",
        (F.col("_past").cast("double") / F.col("baseline_count")).alias("baseline_mean"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the builders with it.

ACCOUNT_STATE_PERIODS_SQL = """
WITH months AS (
  SELECT account_code AS account_id, year_month,
         max(nullif(product_code, 'NULL')) AS product_code, max(nullif(account_state, 'NULL')) AS account_state,
         max(nullif(is_open, 'NULL')) AS is_open, max(nullif(is_pledged, 'NULL')) AS is_pledged
  FROM account_history GROUP BY 1, 2
),
known AS (
  SELECT account_id, year_month,
         last_value(product_code IGNORE NULLS) OVER w AS product_code,
         last_value(account_state IGNORE NULLS) OVER w AS account_state,
         last_value(is_open IGNORE NULLS) OVER w AS is_open,
         last_value(is_pledged IGNORE NULLS) OVER w AS is_pledged
  FROM months WINDOW w AS (PARTITION BY account_id ORDER BY year_month)
),
states AS (
  SELECT *, concat_ws('|', coalesce(product_code, '~'), coalesce(account_state, '~'),
                      coalesce(is_open, '~'), coalesce(is_pledged, '~')) AS state
  FROM known
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY year_month)
          - row_number() OVER (PARTITION BY account_id, state ORDER BY year_month) AS run
  FROM states
),
periods AS (
  SELECT account_id, min(year_month) AS valid_from, any_value(product_code) AS product_code,
         any_value(account_state) AS account_state, any_value(is_open) AS is_open,
         any_value(is_pledged) AS is_pledged, count(*) AS snapshot_months
  FROM runs GROUP BY account_id, state, run
)
SELECT account_id, valid_from, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
       product_code, account_state, is_open, is_pledged, snapshot_months
FROM periods"""


UNUSUAL_OPERATIONS_SQL = (
    "WITH " + W.FACT_TRANSACTION_CTE_SQL + """,
considered AS (
  SELECT row_number() OVER () AS n, *, abs(gross_amount) AS size, try_strptime(date_key, '%Y%m%d')::DATE AS day
  FROM fact_transaction
  WHERE gross_amount <> 0 AND regexp_full_match(date_key, '[0-9]{8}') AND try_strptime(date_key, '%Y%m%d') IS NOT NULL
)
SELECT x.account_id, x.operation_code, x.date_key, x.instrument_id, x.gross_amount,
       count(*) AS baseline_count, sum(y.size)::DOUBLE / count(*) AS baseline_mean
FROM considered x JOIN considered y ON x.account_id = y.account_id AND y.day < x.day AND y.day >= x.day - 365
GROUP BY x.n, x.account_id, x.operation_code, x.date_key, x.instrument_id, x.gross_amount, x.size
HAVING count(*) >= 10 AND x.size * count(*) > 10 * sum(y.size)"""
)
