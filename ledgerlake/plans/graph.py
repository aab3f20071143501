"""The contact relationship graph and its most influential contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.pagerank import pagerank
from ledgerlake.operators.relational import top_rows

TOLERANCE = 1e-4


def contact_graph_edges(relations: DataFrame) -> DataFrame:
    """Directed, unweighted links; repeats and self links stay, null endpoints drop."""
    return relations.filter(
        F.col("src_contact_id").isNotNull() & F.col("dst_contact_id").isNotNull()
    ).select(F.col("src_contact_id").alias("src"), F.col("dst_contact_id").alias("dst"))


def contact_graph_vertices(contacts: DataFrame, relations: DataFrame) -> DataFrame:
    """Contacts with their customer, plus link endpoints unknown to the CRM (null customer)."""
    known = (
        contacts.filter(F.col("contact_id").isNotNull() & F.col("customer_code").isNotNull())
        .select("contact_id", F.col("customer_code").alias("customer_id"))
        .distinct()
    )
    endpoints = (
        relations.select(F.col("src_contact_id").alias("contact_id"))
        .union(relations.select(F.col("dst_contact_id").alias("contact_id")))
        .filter(F.col("contact_id").isNotNull())
        .distinct()
    )
    unknown = endpoints.join(known, "contact_id", "left_anti").select(
        "contact_id", F.lit(None).cast("string").alias("customer_id")
    )
    return known.unionByName(unknown)


def contact_pagerank(vertices: DataFrame, edges: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """PageRank of every vertex of the contact graph."""
    return pagerank(vertices, edges, tol=tol, vertex="contact_id").select(
        F.col("contact_id").cast("bigint"), F.col("rank").cast("double")
    )


def top_connected_contacts(ranks: DataFrame, vertices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known contacts with the highest rank, ties by id, with their customer."""
    known = ranks.join(vertices.filter(F.col("customer_id").isNotNull()), "contact_id")
    top = top_rows(known, [F.col("rank").desc(), F.col("contact_id").asc()], k)
    return top.select("position", "contact_id", "customer_id", "rank")


CONTACT_GRAPH_EDGES_SQL = """
SELECT src_contact_id AS src, dst_contact_id AS dst FROM relations
WHERE src_contact_id IS NOT NULL AND dst_contact_id IS NOT NULL"""

CONTACT_GRAPH_VERTICES_SQL = """
WITH known AS (
  SELECT DISTINCT contact_id, customer_code AS customer_id FROM contacts
  WHERE contact_id IS NOT NULL AND customer_code IS NOT NULL
),
endpoints AS (
  SELECT src_contact_id AS contact_id FROM relations WHERE src_contact_id IS NOT NULL
  UNION SELECT dst_contact_id FROM relations WHERE dst_contact_id IS NOT NULL
)
SELECT * FROM known
UNION ALL
SELECT contact_id, NULL::VARCHAR FROM endpoints WHERE contact_id NOT IN (SELECT contact_id FROM known)"""
