"""Allow and block rules for page addresses.

A rule names a host and the beginning of a path, and covers the host with all its
subdomains. Each address is expanded into the host endings and path beginnings that
rules could name; these are hashed and joined with the rules on the first digits of
the hash, the full digest confirms each hit, and the longest rule wins.

What rules can tell apart is only the end of a host and the start of a path, so
addresses are first reduced to that and judged once per distinct value. All of it
is column expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = 8  # hexadecimal digits to join on


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path after it; both empty without one."""
    url, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (null if none fits) and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The rule with
    the longest text wins; of equally long ones the one with the longer host, of
    repeated ones a block. Without a rule the verdict is ``default``. Columns of
    ``pages`` with these names are replaced.
    """
    labels = F.size(F.split("host", r"\."))
    shapes = rules.where("host <> ''").agg(F.sort_array(F.collect_set(labels)), F.sort_array(F.collect_set(F.length("path")))).first()
    # As many numbers as a host can have labels, and a rule's path characters.
    depths, lengths = shapes[0] or [1], shapes[1] or [0]
    text = F.concat("host", "path")
    digests = rules.where("host <> ''").select(
        text.alias("rule"), "verdict", F.length("host").alias("host_length"), F.sha2(text, 256).alias("digest")
    ).withColumn("prefix", F.substring("digest", 1, _PREFIX))

    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "_end", "_start")]
    pages = pages.select(*kept, host.alias("host"), path.alias("path")).withColumns(
        {"_end": F.substring_index("host", ".", -max(depths)), "_start": F.substring("path", 1, max(lengths))}
    )
    ends = F.filter(F.array(*map(F.lit, depths)), lambda n: n <= F.size(F.split("_end", r"\.")))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("_start"))
    spelled = pages.where("host <> ''").select("_end", "_start").distinct()
    judged = (
        spelled.select("_end", "_start", F.explode(ends).alias("depth"), starts.alias("starts"))
        .select("_end", "_start", "depth", F.explode("starts").alias("length"))
        .withColumn("expression", F.expr("concat(substring_index(_end, '.', -depth), substring(_start, 1, length))"))
        .select("_end", "_start", F.sha2("expression", 256).alias("full"))
        .withColumn("prefix", F.substring("full", 1, _PREFIX))
        .join(digests, "prefix").where("full = digest")
        .groupBy("_end", "_start")
        .agg(F.max(F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("best"))
        .select("_end", "_start", "best.rule", "best.verdict")
    )
    return (
        pages.join(judged, ["_end", "_start"], "left")
        .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )
