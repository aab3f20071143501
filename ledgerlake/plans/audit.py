"""Which feed rows the warehouse loads reject or can't fully read, and why.

The conditions follow the builders in ``warehouse.py``; a row has the first reason
that applies. ``copies`` counts equal rows of the ownership feed, which are kept
as one line however often they repeat; it is 1 for all other feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C

LOADED = "loaded"


def _any_null(*cols: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _audited(feed: DataFrame, table: str, reasons: dict[str, Column], copies: Column | None = None) -> DataFrame:
    first = F.coalesce(*[F.when(applies, F.lit(reason)) for reason, applies in reasons.items()], F.lit(LOADED))
    columns = [c for c in feed.columns if not c.startswith("_")]
    return feed.select(
        F.lit(table).alias("table_name"), first.alias("reason"), F.to_json(F.struct(*columns)).alias("feed_row"),
        (F.lit(1) if copies is None else copies).cast("bigint").alias("copies"),
    )


def audited_operations(operations: DataFrame) -> DataFrame:
    """Rows of the operations feed with what the transaction fact makes of them."""
    token = (
        (C.day_key("effective_at") == "null") | (F.col("operation_code") == "null") | (F.col("account_code") == C.NULL_TOKEN)
    )
    unreadable = (
        C.quantity(C.default_missing("quantity", "0.0")).isNull() | C.money(C.default_missing("gross_amount", "0.0")).isNull()
    )
    missing = _any_null("account_code", "operation_code", "instrument_code", "effective_at")
    return _audited(operations, "fact_transaction", {"missing": missing, "token": token, "unreadable": unreadable})


def audited_positions(positions: DataFrame) -> DataFrame:
    """Rows of the positions feed with what the balance fact makes of them."""
    unreadable = C.money("securities_value").isNull() | C.money("cash_value").isNull()
    return _audited(positions, "fact_balance", {"missing": _any_null(*positions.columns), "unreadable": unreadable})


def audited_interactions(interactions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows of the interactions feed with what the interaction fact makes of them."""
    known = contacts.filter(C.is_present("customer_code")).select("contact_id", F.lit(True).alias("_known"))
    return _audited(
        interactions.join(known, "contact_id", "left"), "fact_interaction",
        {"missing": _any_null(*interactions.columns), "unresolved": F.col("_known").isNull()},
    )


def audited_links(party_accounts: DataFrame) -> DataFrame:
    """Rows of the ownership feed with what the bridge makes of them: of equal rows, one is loaded."""
    keys = ["account_code", "customer_code", "role"]
    rows = party_accounts.groupBy(*keys).agg(F.count("*").alias("_copies"))
    reasons = {
        "missing": _any_null(*keys),
        "token": (F.col("account_code") == C.NULL_TOKEN) | (F.col("customer_code") == C.NULL_TOKEN),
    }
    audited = _audited(rows, "bridge_customer_account", reasons, F.col("_copies"))
    kept, n = F.col("reason") == LOADED, F.col("copies")
    split = F.when(
        kept & (n > 1),
        F.array(
            F.struct(F.lit(LOADED).alias("reason"), F.lit(1).cast("bigint").alias("copies")),
            F.struct(F.lit("repeat").alias("reason"), (n - 1).alias("copies")),
        ),
    ).otherwise(F.array(F.struct("reason", "copies")))
    return audited.select("table_name", "feed_row", F.inline(split)).select("table_name", "reason", "feed_row", "copies")


def reason_counts(audited: DataFrame) -> DataFrame:
    """Feed rows per load and reason."""
    return audited.groupBy("table_name", "reason").agg(F.sum("copies").alias("row_count"))
