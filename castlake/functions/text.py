"""String helpers shared by the catalog and timeline operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"



def ascii_lower(c: Column) -> Column:
    """Fold only A-Z to lower case; other characters keep their code points."""
    return F.translate(c, _UPPER, _LOWER)


def is_blank(c: Column) -> Column:
    """Null, or empty after removing outer white space (spaces, tabs, line breaks)."""
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == "")


def parse_string_array(c: Column) -> Column:
    """The JSON array of strings in ``c``; null when the text is anything else."""
    kind = F.schema_of_variant(F.try_parse_json(c))
    items = F.from_json(c, "array<string>")
    strings = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(items, lambda x: x.isNull())
    return F.when(strings, items)


def clock_label(seconds: Column) -> Column:
    """'mm:ss' below an hour, 'h:mm:ss' from one hour; seconds floored."""
    total = F.floor(seconds).cast("bigint")
    h = F.floor(total / 3600)
    m = F.floor((total % 3600) / 60)
    s = total % 60
    return F.when(
        h > 0, F.format_string("%d:%02d:%02d", h, m, s)
    ).otherwise(F.format_string("%02d:%02d", m, s))


def sanitize_file_name(c: Column, max_len: int = 100) -> Column:
    """Replace characters outside [a-zA-Z0-9._-] by '_' and keep the first ``max_len``."""
    return F.substring(F.regexp_replace(c, r"[^a-zA-Z0-9._\-]", "_"), 1, max_len)


def title_from_file_name(c: Column) -> Column:
    """A display title from a file name: extension dropped, '-' and '_' become spaces."""
    return F.regexp_replace(F.regexp_replace(c, r"\.[^.]*$", ""), r"[-_]", " ")
