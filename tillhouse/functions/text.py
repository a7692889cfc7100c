"""Identifiers and labels derived from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    md5,
    regexp_replace,
    substring,
    when,
)


def deterministic_uuid(*parts: Column) -> Column:
    """Return a lowercase version-4 UUID derived only from `parts`."""
    digest = md5(concat_ws(":", *parts))
    segments = [("", 1, 8), ("-", 9, 4), ("-4", 14, 3), ("-8", 18, 3), ("-", 21, 12)]
    return concat(
        *(concat(lit(prefix), digest.substr(*span)) for prefix, *span in segments)
    )


def folder_label(value: Column) -> Column:
    """Convert any string to a safe folder name, such as `house-yard-5e0c1f2a`.

    The slug is short and ASCII-only, so it is valid on every file system. The checksum suffix
    distinguishes values that differ only in case, padding or punctuation.
    """
    slug = substring(regexp_replace(value, "[^A-Za-z0-9]+", "-"), 1, 40)
    return lower(concat_ws("-", slug, F.hex(crc32(value.cast("binary")))))


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition in `cases`, or `otherwise` if none match."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(otherwise))
