"""Column expressions for the bank's extract conventions.

Extracts mark a missing value either as SQL null (an empty CSV field) or as the
literal text ``NULL``. The two are treated differently on purpose by several
builders, so every helper here says which one it handles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "NULL"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def as_col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for SQL null or exactly the text ``NULL``."""
    c = as_col(c)
    return c.isNull() | (c == F.lit(NULL_TOKEN))


def is_present(c: str | Column) -> Column:
    """Non-null and not exactly the text ``NULL`` (case-sensitive)."""
    c = as_col(c)
    return c.isNotNull() & (c != F.lit(NULL_TOKEN))


def default_missing(c: str | Column, default) -> Column:
    """SQL null or the whole value ``NULL`` becomes ``default``."""
    return F.coalesce(F.nullif(as_col(c), F.lit(NULL_TOKEN)), F.lit(default))


def replace_token(c: str | Column, replacement: str, token: str = NULL_TOKEN) -> Column:
    """Replace every occurrence of the token inside the text; SQL null stays null."""
    return F.replace(as_col(c), F.lit(token), F.lit(replacement))


def day_key(c: str | Column) -> Column:
    """``yyyyMMdd`` key from a timestamp text: lower-case, cut at the first blank, drop ``-``.

    No validation: the text ``NULL`` gives ``null`` (a string), SQL null stays null.
    """
    return F.replace(F.substring_index(F.lower(as_col(c)), " ", 1), F.lit("-"), F.lit(""))


def month_key(c: str | Column) -> Column:
    """``yyyyMM`` becomes the key of the month's first day, ``yyyyMM01``."""
    return F.lower(F.concat(as_col(c).cast("string"), F.lit("01")))


def is_day_key(c: str | Column) -> Column:
    """A valid day key is exactly eight digits."""
    return F.coalesce(as_col(c).rlike(r"^[0-9]{8}\z"), F.lit(False))


def real_day(c: str | Column) -> Column:
    """The date of a ``yyyyMMdd`` key; null if no such day exists."""
    c = as_col(c)
    text = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(is_day_key(c), text.try_cast("date"))


def day_number(c: str | Column) -> Column:
    """Days since 1970 of a ``yyyyMMdd`` key, for distances between days; null if no such day exists."""
    return F.unix_date(real_day(c))


def written_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a ``yyyy-MM-dd HH:mm:ss`` text, every day 24 hours long; null if no such time exists."""
    c = as_col(c)
    clock = [F.substring(c, at, 2).try_cast("int") * unit for at, unit in ((12, 3600), (15, 60), (18, 1))]
    written = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(written, F.unix_date(F.substring(c, 1, 10).try_cast("date")).cast("bigint") * 86400 + sum(clock[1:], clock[0]))


def prefix_code(c: str | Column, n: int = 2) -> Column:
    """The first ``n`` characters, case kept (activity codes)."""
    return F.substring(as_col(c), 1, n)


def flag(c: str | Column) -> Column:
    """A 0/1 flag text as int; null, ``NULL`` or other text gives 0."""
    return F.coalesce(as_col(c).try_cast("int"), F.lit(0))


def money(c: str | Column) -> Column:
    """Decimal euros from text; ``NULL`` or a decimal comma gives null."""
    return as_col(c).try_cast(MONEY)


def quantity(c: str | Column) -> Column:
    """A quantity as double from text; unparsable text gives null."""
    return as_col(c).try_cast("double")


def age(birth_year: str | Column, as_of_year: int) -> Column:
    """Distance in years from an integer birth year of at least 1900; otherwise 65."""
    y = as_col(birth_year).try_cast("int")
    return F.when(y >= 1900, F.abs(y - F.lit(int(as_of_year)))).otherwise(F.lit(65)).cast("int")


def years_since(key: str | Column, as_of_year: int) -> Column:
    """Absolute distance between a date key's year and ``as_of_year``; 0 if not a year."""
    y = F.substring(as_col(key), 1, 4).try_cast("int")
    return F.coalesce(F.abs(y - F.lit(int(as_of_year))), F.lit(0)).cast("int")


def monthly_rate(count: str | Column, years: str | Column) -> Column:
    """``count / (12 * years)`` rounded half up; null when ``years`` is 0."""
    ratio = F.try_divide(as_col(count).cast("double"), (as_col(years) * F.lit(12)).cast("double"))
    return F.round(ratio, 0)


def hash_bucket(*parts: str | Column, seed: int = 12345, buckets: int = 100) -> Column:
    """Deterministic bucket: first 8 hex digits of md5('<seed>:<parts joined by :>') mod buckets.

    Depends only on the key, never on row order or partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), F.concat_ws(":", *[as_col(p) for p in parts]))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")
