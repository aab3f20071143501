"""What type the text columns of a feed hold, before the feed gets a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C

#: The part of a column's values, in percent, that must have a form for the column to have that type.
FITTING = 99
#: Codes with leading zeros are no numbers.
_WHOLE = r"-?(?:0|[1-9][0-9]*)"


def _forms(c: Column) -> dict[str, Column]:
    """Whether a text has the form of each type, the narrowest first."""
    return {
        "bigint": c.rlike(rf"^{_WHOLE}\z") & c.try_cast("bigint").isNotNull(),
        "decimal": c.rlike(rf"^{_WHOLE}(?:\.[0-9]+)?\z"),
        "timestamp": C.written_seconds(c).isNotNull(),
    }


def infer_types(feed: DataFrame, name: str) -> DataFrame:
    """One row per text column: its inferred type, and how many values there are, missing, and without its form.

    SQL nulls and the text ``NULL`` are missing and have no say. All columns are judged
    in one pass, and every row counts.
    """
    texts = [f.name for f in feed.schema.fields if f.dataType.simpleString() == "string"]
    counts = []
    for column in texts:
        value = F.nullif(F.col(column), F.lit(C.NULL_TOKEN))
        forms = [F.count_if(fits).alias(kind) for kind, fits in _forms(value).items()]
        counts.append(F.struct(F.count(value).alias("values"), F.count_if(F.col(column).isNull()).alias("nulls"), F.count("*").alias("rows"), *forms).alias(column))
    judged = feed.agg(*counts).select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in texts])).alias("c")).select("c.*")
    fits = lambda kind: (F.col("n.values") > 0) & (F.col(f"n.{kind}") * 100 >= F.col("n.values") * FITTING)
    kinds = list(_forms(F.lit("")))
    inferred, misfits = F.lit("string"), F.lit(0).cast("bigint")
    for kind in reversed(kinds):
        inferred = F.when(fits(kind), kind).otherwise(inferred)
        misfits = F.when(fits(kind), F.col("n.values") - F.col(f"n.{kind}")).otherwise(misfits)
    return judged.select(
        F.lit(name).alias("table_name"), "column_name", inferred.alias("inferred_type"), F.col("n.values").alias("value_count"),
        F.col("n.nulls").alias("null_count"), (F.col("n.rows") - F.col("n.values") - F.col("n.nulls")).alias("token_count"),
        misfits.alias("misfit_count"),
    )
