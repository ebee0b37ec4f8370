"""Column expressions for checking, normalizing and parsing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(col_name: str) -> Column:
    """Check that a string is neither null nor empty. The feeds use both for a missing ID."""
    return F.col(col_name) != ""


def empty_as_null(col_name: str) -> Column:
    """Replace empty strings with null."""
    return F.when(is_non_empty(col_name), F.col(col_name))


def lower_case(text: Column) -> Column:
    """Lowercase text and map Greek final sigma to regular sigma, as both uppercase the same."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library. ASCII text skips the call."""
    nfc = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), nfc).otherwise(text)


def normalize_text(text: Column) -> Column:
    """Normalize Unicode form, case and spacing, preserving accents."""
    return F.regexp_replace(F.trim(lower_case(normalize_nfc(text))), " {2,}", " ")


def extract_platform(user_agent: Column) -> Column:
    """Extract the first item in a user agent's first parentheses, defaulting to `unknown`."""
    platform = F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return F.coalesce(F.nullif(platform, F.lit("")), F.lit("unknown"))
