"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters to trim. Non-breaking spaces are treated as content and preserved.
PADDING = " \t\r\n"


def trim_text(text: Column | str) -> Column:
    """Trim spaces, tabs and line breaks. Spark's built-in ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(PADDING))


def normalize_upper(text: Column | str) -> Column:
    """Trim and uppercase text. Used to normalize order names and categories."""
    return F.upper(trim_text(text))


def normalize_lower(text: Column | str) -> Column:
    """Trim and lowercase text. Used to normalize email addresses and usernames."""
    return F.lower(trim_text(text))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether a regex matches the entire string, including any trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null.

    Spark's casts accept padding and partial values, so strict parsing validates the format first.
    """
    return F.when(
        is_full_match(text, pattern), F.col(text) if isinstance(text, str) else text
    )


def folder_key(text: Column | str) -> Column:
    """Build a path-safe partition value that uniquely identifies a string or null.

    Raw values are unsafe as directory names: empty strings collide with null, long strings exceed
    name limits, and some file systems normalize case or accents. A hash of the full string keeps
    values distinct. The label prefix is only for readability.
    """
    label = F.left(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit(32))
    return F.coalesce(F.concat(label, F.lit("-"), F.sha1(text)), F.lit("none"))
