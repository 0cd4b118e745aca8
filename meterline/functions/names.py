"""Normalization of manually entered device IDs and signal names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, convert no-break spaces to regular spaces, then collapse and trim spaces."""
    translated = translate(
        name,
        string.ascii_uppercase + "\N{NO-BREAK SPACE}",
        string.ascii_lowercase + " ",
    )
    return trim(regexp_replace(translated, " +", " "))
