"""Former customers removed from the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.plans import customers as CU
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.loads import WAREHOUSE_ORDER
from ledgerlake.sources.lake import Lake

FORMER_CUSTOMER = "Ancien client"
#: The tables that name customers or accounts, and by which column. The links come last: they tell which accounts go.
TABLES_WITH_PEOPLE = {
    "fact_interaction": "customer_id",
    "customer_record": "customer_id",
    "dim_customer": "customer_id",
    "dim_account": "account_id",
    "fact_account_month": "account_id",
    "fact_balance": "account_id",
    "fact_transaction": "account_id",
    "bridge_customer_account": "customer_id",
}


def former_customers(contacts: DataFrame) -> DataFrame:
    """Codes of customers whose contacts are all marked as former; missing codes name nobody."""
    former = F.coalesce(F.col("status") == FORMER_CUSTOMER, F.lit(False))
    return (
        contacts.where(C.is_present("customer_code"))
        .groupBy(F.col("customer_code").alias("customer_id")).agg(F.bool_and(former).alias("former"))
        .where("former").select("customer_id")
    )


def orphaned_accounts(bridge: DataFrame, erased: DataFrame) -> DataFrame:
    """Accounts that only erased customers hold, in whatever role."""
    holders = bridge.join(erased.withColumn("erased", F.lit(True)), "customer_id", "left")
    return (
        holders.groupBy("account_id").agg(F.bool_and(F.coalesce("erased", F.lit(False))).alias("orphaned"))
        .where("orphaned").select("account_id")
    )


def erase_customers(lake: Lake, erased: DataFrame) -> DataFrame:
    """Remove ``erased`` (``customer_id``) and the accounts they alone hold from the published tables.

    Returns ``table_name``, ``removed_rows`` and ``kept_rows`` of every published
    table. The kept rows of a table are written beside it before they replace it,
    since a table can't be read while it is overwritten. A run that was stopped
    in between starts again from freshly published tables.
    """
    gone = {
        "customer_id": lake.publish("staging/erased_customers", erased),
        "account_id": lake.publish("staging/erased_accounts", orphaned_accounts(lake.table("bridge_customer_account"), erased)),
    }
    before = {name: lake.table(name).count() for name in WAREHOUSE_ORDER}
    kept = dict(before)
    for name, key in TABLES_WITH_PEOPLE.items():
        rows = lake.publish(f"staging/kept_{name}", lake.table(name).join(gone[key], key, "left_anti").select(lake.table(name).columns))
        kept[name] = lake.publish(name, rows).count()
    return lake.spark.createDataFrame(
        [(name, before[name] - kept[name], kept[name]) for name in WAREHOUSE_ORDER],
        "table_name string, removed_rows bigint, kept_rows bigint",
    )


# Equivalent SQL (DuckDB) over views named after the feeds; the tests compare the job with it.

_TABLE_SQL = {
    "dim_customer": W.DIM_CUSTOMER_SQL, "dim_account": W.DIM_ACCOUNT_SQL, "dim_date": W.DIM_DATE_SQL,
    "dim_instrument": W.DIM_INSTRUMENT_SQL, "dim_operation": W.DIM_OPERATION_SQL, "dim_product": W.DIM_PRODUCT_SQL,
    "dim_activity_type": W.DIM_ACTIVITY_TYPE_SQL, "bridge_customer_account": W.BRIDGE_CUSTOMER_ACCOUNT_SQL,
    "fact_account_month": W.FACT_ACCOUNT_MONTH_SQL, "fact_balance": W.FACT_BALANCE_SQL,
    "fact_transaction": W.FACT_TRANSACTION_SQL, "fact_interaction": W.FACT_INTERACTION_SQL,
    "customer_record": CU.CUSTOMER_RECORD_SQL,
}


def _counts_sql(name: str) -> str:
    key = TABLES_WITH_PEOPLE.get(name)
    gone = f"{key} IS NOT NULL AND {key} IN (SELECT {key} FROM gone_{key})" if key else "false"
    return (
        f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {gone}) AS removed_rows, "
        f"count(*) FILTER (WHERE NOT ({gone})) AS kept_rows FROM ({_TABLE_SQL[name]})"
    )


ERASE_CUSTOMERS_SQL = f"""
WITH gone_customer_id AS MATERIALIZED (
  SELECT customer_code AS customer_id FROM contacts
  WHERE customer_code IS NOT NULL AND customer_code <> 'NULL'
  GROUP BY customer_code HAVING count(*) = count(*) FILTER (WHERE status = '{FORMER_CUSTOMER}')
), gone_account_id AS MATERIALIZED (
  SELECT account_id FROM ({W.BRIDGE_CUSTOMER_ACCOUNT_SQL})
  GROUP BY account_id HAVING bool_and(customer_id IN (SELECT customer_id FROM gone_customer_id))
)
""" + " UNION ALL ".join(map(_counts_sql, WAREHOUSE_ORDER))
