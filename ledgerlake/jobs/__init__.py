"""Entry points: ``job(spark, feeds_root) -> DataFrame``.

Each job reads the landed feeds under ``feeds_root``, runs its builders,
publishes its tables under the lake's output folder (``ledgerlake.output.dir``,
else the session's warehouse folder) and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

AS_OF_YEAR_CONF = "ledgerlake.asOfYear"
REPORT_YEAR = 2020


def report_year(spark: SparkSession) -> int:
    """The as-of year of the published reports: ``ledgerlake.asOfYear`` or the current report year."""
    return int(spark.conf.get(AS_OF_YEAR_CONF, str(REPORT_YEAR)))
