"""Word splitting with native Spark expressions, for operators that avoid sending text to Python workers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of digits, letters and non-ASCII characters. The text must already be lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but is equivalent only on pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_list(text: Column) -> Column:
    """Return the words of a text in order, with A-Z lowercased. A null text gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
