"""Who a customer is, and which customers belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.operators.components import connected_components

PARTY_ATTRIBUTES = [
    "birth_year", "birth_country", "gender", "marital_status", "occupation_group", "occupation", "department",
]
CODE_DIGITS = 9


def stated(c: str | Column) -> Column:
    """The value without surrounding blanks; null for empty text and for ``NULL`` in any case."""
    value = F.trim(C.as_col(c))
    return F.when((value != "") & (F.upper(value) != C.NULL_TOKEN), value)


def repaired_code(c: str | Column) -> Column:
    """A customer code with its lost leading zeros back; null if it names nobody."""
    code = stated(c)
    short = code.rlike(r"^[0-9]+\z") & (F.length(code) < CODE_DIGITS)
    return F.when(short, F.lpad(code, CODE_DIGITS, "0")).otherwise(code)


def _settled(feed: DataFrame, attributes: list[str], *more: Column) -> DataFrame:
    """Per customer the value that most rows state for each attribute, and how many attributes are in conflict.

    Exact repeats of a row count once; ties go to the smallest value.
    """
    rows = feed.distinct().select(
        repaired_code("customer_code").alias("customer_id"), *[stated(c).alias(c) for c in attributes]
    )
    conflicts = [F.coalesce((F.min(c) != F.max(c)).cast("int"), F.lit(0)) for c in attributes]
    return rows.filter("customer_id is not null").groupBy("customer_id").agg(
        *[F.mode(c, True).alias(c) for c in attributes], sum(conflicts[1:], conflicts[0]).alias("_conflicts"), *more
    )


def customer_master(contacts: DataFrame, party_names: DataFrame, parties: DataFrame) -> DataFrame:
    """One row per customer of ``parties``, with repaired codes and one value for each attribute.

    ``contact_count`` is the number of the customer's contacts, ``conflict_count``
    the number of attributes for which its rows state different values.
    """
    people = _settled(parties, PARTY_ATTRIBUTES)
    names = _settled(party_names, ["full_name"]).withColumnRenamed("_conflicts", "_name_conflicts")
    known = _settled(contacts, ["status"], F.count("*").alias("_contacts")).withColumnRenamed("_conflicts", "_status_conflicts")
    joined = people.join(names, "customer_id", "left").join(known, "customer_id", "left")
    conflicts = F.col("_conflicts") + F.coalesce("_name_conflicts", F.lit(0)) + F.coalesce("_status_conflicts", F.lit(0))
    return joined.select(
        "customer_id", "full_name", "status", *PARTY_ATTRIBUTES,
        F.coalesce("_contacts", F.lit(0)).cast("bigint").alias("contact_count"),
        conflicts.cast("int").alias("conflict_count"),
    )


def customer_groups(bridge: DataFrame, contacts: DataFrame, relations: DataFrame) -> DataFrame:
    """The group of every customer: those it reaches through shared accounts and contact links.

    ``group_id`` is the group's smallest customer. Holders of one account are all
    linked to the smallest of them, so a widely shared account makes no pairs.
    """
    customers = bridge.select("customer_id").distinct()
    first = bridge.groupBy("account_id").agg(F.min("customer_id").alias("b"))
    shared = bridge.join(first, "account_id").select(F.col("customer_id").alias("a"), "b")
    people = contacts.select("contact_id", F.col("customer_code").alias("customer_id")).join(
        customers, "customer_id", "left_semi"
    )

    def end(column: str, name: str) -> DataFrame:
        return people.select(F.col("contact_id").alias(column), F.col("customer_id").alias(name))

    related = (
        relations.select("src_contact_id", "dst_contact_id").distinct()
        .join(end("src_contact_id", "a"), "src_contact_id").join(end("dst_contact_id", "b"), "dst_contact_id")
        .select("a", "b")
    )
    components = connected_components(shared.unionByName(related)).withColumnRenamed("id", "customer_id")
    return customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )


def latest_values(fact_balance: DataFrame) -> DataFrame:
    """One row per account with its newest valuation: ``valued_on`` and the day's greatest amounts."""
    daily = fact_balance.filter(C.is_day_key("date_key")).groupBy("account_id", F.col("date_key").alias("valued_on")).agg(
        F.max("securities_value").alias("securities_value"), F.max("cash_value").alias("cash_value")
    )
    newest = F.max_by(F.struct("valued_on", "securities_value", "cash_value"), "valued_on")
    return daily.groupBy("account_id").agg(newest.alias("_newest")).select("account_id", "_newest.*")


def group_holdings(groups: DataFrame, bridge: DataFrame, fact_balance: DataFrame) -> DataFrame:
    """Customers, accounts and latest balances of each of :func:`customer_groups`, every account counted once."""
    # All holders of an account are in one group, so any of them names it.
    accounts = bridge.groupBy("account_id").agg(F.min("customer_id").alias("customer_id")).join(groups, "customer_id")
    latest = latest_values(fact_balance)
    held = accounts.join(latest, "account_id", "left").groupBy("group_id").agg(
        F.count("*").alias("account_count"),
        F.sum("securities_value").cast(C.MONEY_SUM).alias("securities_balance"),
        F.sum("cash_value").cast(C.MONEY_SUM).alias("cash_balance"),
    )
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("customer_count"))
    return sizes.join(held, "group_id").select(
        "group_id", "customer_count", "account_count", "securities_balance", "cash_balance"
    )
