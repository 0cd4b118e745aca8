"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from meterline.functions.columns import coalesce_zero
from meterline.operators.rows import replicate_rows, stable_hash
from meterline.session import (
    BROADCAST_BYTES_KEY,
    MIN_PIECE_ROWS_KEY,
    get_setting,
    get_shuffle_partitions,
)

_PIECES_PER_TASK = 4
_FIELD_BYTES = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), key_conditions, how).drop(
        *key_aliases.values()
    )


def filter_latest_loads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows with the highest ``load`` per key. Keys that appear only in load 0 are left out of the lookup."""
    reloads = (
        df.filter(col("load") > 0).groupBy(*keys).agg(F.max("load").alias("_newest"))
    )
    return (
        join_null_safe(df, reloads, keys, "left")
        .filter(col("load") == coalesce_zero("_newest"))
        .drop("_newest")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of a DataFrame with a flat schema and return whether it is small enough to broadcast."""
    row_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_setting(df.sparkSession, BROADCAST_BYTES_KEY)


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *conditions: Column,
    broadcast: bool = False,
    how: str = "left",
    spread_by: Column | None = None,
    piece_rows: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame with potentially skewed keys to a lookup table. Null keys never match.

    Set ``broadcast`` only if ``fits_broadcast`` allows it. Otherwise the keys of ``df`` are counted first. Each
    skewed key is salted in proportion to its row count, using ``spread_by`` or else a hash of the row, and only
    the lookup rows of skewed keys are replicated. For an expensive join condition, set ``piece_rows`` (rows per
    task) below the session default. Pass ``counts`` with a ``rows`` column to skip the counting when the row counts
    of the skewed keys are known or cheaper to estimate.
    """
    if broadcast:
        lookup = F.broadcast(lookup)
    else:
        piece_rows = piece_rows or get_setting(df.sparkSession, MIN_PIECE_ROWS_KEY)
        if counts is None:
            skewed_keys = _find_skewed_keys(df, keys, count("*"), piece_rows)
        else:
            skewed_keys = _find_skewed_keys(
                counts.filter(col("rows") > piece_rows), keys, F.sum("rows"), piece_rows
            )
        skewed_keys = F.broadcast(skewed_keys)
        is_skewed = xxhash64(*keys) == col("_key")
        num_salts = coalesce("_salts", lit(1))
        salt = pmod(stable_hash(df) if spread_by is None else spread_by, num_salts)
        df = (
            df.join(skewed_keys, is_skewed, "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )
        lookup = replicate_rows(
            lookup.join(skewed_keys, is_skewed, "left"), num_salts, "_salt"
        ).drop("_key", "_salts")
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop("_salt", *key_aliases.values())


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_count: Column, piece_rows: int
) -> DataFrame:
    """Return the hashes of keys with more than ``piece_rows`` rows, and the number of salt buckets for each.

    The result is capped at the total number of pieces across all tasks, so any key dropped by the cap is smaller
    than one such piece of the data.
    """
    max_pieces = _PIECES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_salts = least(ceil(row_count / piece_rows), lit(max_pieces))
    key_counts = df.groupBy(xxhash64(*keys).alias("_key")).agg(
        num_salts.alias("_salts"), row_count.alias("rows")
    )
    return (
        key_counts.filter(col("_salts") > 1)
        .orderBy(desc("rows"), "_key")
        .limit(max_pieces)
        .drop("rows")
    )
