"""From raw documents to a training mix: filter, deduplicate, decontaminate, pseudonymize, mix.

Every stage takes ``(spark, docs, root)``: the documents the stage before kept and
the folder of the text tables. :func:`run` writes each stage's result as Parquet
and reads it back for the next, so a failed stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.decontamination import benchmark_overlaps
from ledgerlake.llm.mixing import plan_mixture, sized, take
from ledgerlake.llm.pseudonyms import pseudonymize
from ledgerlake.llm.similarity import near_duplicates
from ledgerlake.operators.staging import materialize, sent_if_small
from ledgerlake.sources.lake import checkpoint_dir


#: Up to this many ids (some 20 MB) are sent to all tasks, so that texts need not be shuffled to drop documents.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; those without an id stay."""
    return docs.join(sent_if_small(dropped.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under 0.7. Null and empty texts stay."""
    return docs.where(jobs.toxicity_model(spark, root).score(F.col("text")) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-identical ones, that with the smallest id.

    Of rows that repeat an id one stays; rows without an id, and texts without words, all stay.
    """
    groups = materialize(
        near_duplicates(docs).where("doc_id is not null")
        .groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    )
    kept = _without(docs, groups.where("first < doc_id"))
    repeated = groups.where("first = doc_id and rows > 1")
    if not repeated.isEmpty():
        single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(single)
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = materialize(benchmark_overlaps(docs, jobs.read(spark, root, "benchmark")).select("doc_id").distinct())
    return _without(docs, leaks)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    return docs.withColumn("text", pseudonymize(F.col("text"), jobs.pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: each document as many times as the mix takes it."""
    docs = sized(docs)
    taken = take(docs, plan_mixture(docs)).where("copies > 0")
    return taken.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents under ``root``; each run writes its stages to a folder of its own."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
