"""The bank's extract dialect: `;`-delimited text with a header line.

Writing keeps every value as it is: no trimming, quotes doubled, values holding
the delimiter or quotes quoted. SQL null is an empty field; an empty string is
written quoted so the two stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows of one extract file, some tens of megabytes.
FILE_ROWS = 250_000

EXTRACT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    **EXTRACT_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
}

# Reading: an unquoted empty field is SQL null and a quoted "" an empty string. The
# null marker is set to a character that does not occur in text, so that Spark does
# not also turn the empty string into null.
READ_OPTIONS = {
    **EXTRACT_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def read_extract(spark: SparkSession, path: str, schema: str, multiline: bool = False) -> DataFrame:
    """Read extract files (a file, folder or glob) with a declared schema."""
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def write_extract(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write extract files in parallel; one file only on request (small outputs).

    Otherwise no file has more than ``FILE_ROWS`` rows: values may hold line breaks, so
    each file is read back by one task.
    """
    if single_file:
        df = df.coalesce(1)
    rows = 0 if single_file else FILE_ROWS
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows).csv(path)
