"""Entry points over a folder of text tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import secrets
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.captures import read_captures, write_captures
from ledgerlake.llm.collocations import collocations
from ledgerlake.llm.copies import exact_copies
from ledgerlake.llm.decontamination import benchmark_overlaps
from ledgerlake.llm.fingerprints import fingerprint, likeness, with_shingles, with_successor
from ledgerlake.llm.language import fit_languages
from ledgerlake.llm.mixing import plan_mixture, sized, take
from ledgerlake.llm.pseudonyms import pseudonymize
from ledgerlake.llm.quality import fit_rules, with_statistics
from ledgerlake.llm.similarity import near_duplicates
from ledgerlake.llm.toxicity import fit_toxicity
from ledgerlake.llm.urlrules import judge_urls
from ledgerlake.llm.whitening import whiten
from ledgerlake.operators.staging import materialize
from ledgerlake.sources.lake import checkpoint_dir

#: Setting that holds the secret key of the pseudonyms.
KEY_CONF = "ledgerlake.pseudonymKey"
#: Which addresses to take: host, beginning of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by its id's checksum."""
    return F.crc32(id.cast("string")) % folds


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret key.

    Without that setting it is a random key that ends with this process: values
    stay linked within and between its results, but nobody can restore them.
    """
    return spark.conf.get(KEY_CONF, None) or _passing_key()


@cache
def _passing_key() -> str:
    return secrets.token_hex(32)


def toxicity_model(spark: SparkSession, root: str):
    """Learned from labelled documents outside the held-out third."""
    labels = read(spark, root, "labels")
    return fit_toxicity(read(spark, root, "documents"), labels.where(fold(F.col("doc_id"), 3) != 1))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    model = toxicity_model(spark, root)
    return (
        read(spark, root, "documents")
        .select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_duplicates(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's words they hold."""
    return benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    documents = read(spark, root, "documents")
    return documents.withColumn("text", pseudonymize(F.col("text"), pseudonym_key(spark)))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents = sized(read(spark, root, "documents").select("doc_id", "text", "source"))
    return take(documents, plan_mixture(documents)).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from rules learned outside the held-out fifth."""
    held_out = (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    statistics = materialize(with_statistics(read(spark, root, "documents").select("doc_id", held_out, "text")))
    labels = read(spark, root, "labels").select("doc_id", "quality")
    model = fit_rules(statistics.where("not held_out").join(labels, "doc_id"), "quality")
    scored = statistics.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from samples outside the held-out fifth."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang", (fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    found = fit_languages(documents.where("not held_out")).identify(F.col("text"))
    return documents.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure"
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, whose last quarter comes from the next document."""
    documents = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = with_shingles(documents, "text", "own")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chained = with_successor(documents, "doc_id", ["text", "own", "own_whole"], blocks).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 4)), left(coalesce(next_text, ''), int(n_chars div 4)))")
    chained = with_shingles(chained.withColumn("edited", edited), "edited", "changed")
    return chained.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("own").alias("fingerprint"), fingerprint("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), F.coalesce(likeness("own", "next_own"), F.lit(0.0)).alias("near_next"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rules allow or block each page's address."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, one row per capture."""
    folder = f"{checkpoint_dir(spark)}/captures-{uuid.uuid4().hex}"
    write_captures(read(spark, root, "pages"), folder)
    return read_captures(spark, folder).select(
        "page_id", "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), "metadata.refers_to",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of exact copies stays."""
    return exact_copies(read(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight widest directions of all embeddings, whitened."""
    return whiten(read(spark, root, "embeddings"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations(read(spark, root, "documents"))
