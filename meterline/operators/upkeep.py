"""Input data quality: repairing readings, auditing manually maintained rules and reconciling uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnan,
    least,
    lit,
    size,
    struct,
    when,
)

from meterline.functions.columns import is_true, alias_columns
from meterline.functions.names import normalize_name
from meterline.functions.times import (
    CADENCE_SECONDS,
    EPOCH_LIMIT,
    format_epoch,
    floor_to,
    parse_epoch,
)
from meterline.operators.checks import merge_rule_bands, with_in_range
from meterline.operators.filling import normalized_strategy
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.readings import usable
from meterline.schemas import SERIES_KEYS, TIME_FIELDS
from meterline.sources.scratch import materialize
from meterline.sources.uploads import FILE_FORMATS, parse_uploaded_rows

# Lower bound for treating a timestamp as epoch milliseconds (a date in 2001).
MIN_EPOCH_MILLIS = 1e12


def _find_name_corrections(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Map misspelled series to canonical ``proper_*`` names if, once normalized, they match exactly one rule series."""
    normalized_keys = {f"tidy_{name}": normalize_name(name) for name in SERIES_KEYS}
    canonical_series = (
        rules.select(*SERIES_KEYS)
        .distinct()
        .groupBy(*alias_columns(normalized_keys))
        .agg(
            count("*").alias("spellings"),
            *[F.min(name).alias(f"proper_{name}") for name in SERIES_KEYS],
        )
        .filter(col("spellings") == 1)
    )
    canonical_cols = [f"proper_{name}" for name in SERIES_KEYS]
    matched = (
        readings.select(*SERIES_KEYS)
        .distinct()
        .withColumns(normalized_keys)
        .join(canonical_series, list(normalized_keys))
    )
    return matched.filter(array(*SERIES_KEYS) != array(*canonical_cols)).select(
        *SERIES_KEYS, *canonical_cols
    )


def _seconds_from_millis(col_name: str) -> Column:
    """Convert epoch milliseconds to seconds in storage format. Return null for any other value."""
    epoch = parse_epoch(col_name)
    return when(
        (epoch >= MIN_EPOCH_MILLIS) & (epoch < EPOCH_LIMIT * 1000),
        format_epoch(epoch / 1000),
    )


def repair_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return all readings, correcting misspelled names (``renamed``) and millisecond timestamps (``rescaled``).

    Uncorrected, such readings form separate series or have no valid timestamp, so the cleaner imputes values that
    were actually measured. The result can be cleaned like any flat table.
    """
    corrections = materialize(_find_name_corrections(readings, rules))
    joined = look_up(
        readings, corrections, SERIES_KEYS, broadcast=fits_broadcast(corrections)
    )
    return joined.withColumns(
        {f"proper_{name}": _seconds_from_millis(name) for name in TIME_FIELDS}
    ).select(
        *[
            coalesce(f"proper_{name}", name).alias(name)
            for name in (*TIME_FIELDS, *SERIES_KEYS)
        ],
        "value",
        col("proper_device_id").isNotNull().alias("renamed"),
        coalesce("proper_t_measurement", "proper_t_report")
        .isNotNull()
        .alias("rescaled"),
    )


def audit_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Report rule problems and the number of rejected values for each series in ``rules``.

    ``finding`` is the first match among: inverted (``low`` greater than ``high``), rejects_most (over half of the
    values), strategy_conflict, unknown_strategy, redundant (duplicate or overlapping rules) and ok.
    """
    is_inverted = col("low") > col("high")
    rule_counts = rules.groupBy(*SERIES_KEYS).agg(
        count("*").alias("rules"),
        count_if(is_inverted).alias("inverted_rules"),
        size(collect_set(normalized_strategy())).cast("long").alias("strategies"),
        count_if(
            col("fill_strategy").isNotNull() & normalized_strategy().isNull()
        ).alias("unknown_strategies"),
    )
    band_counts = (
        merge_rule_bands(rules.filter(~is_inverted))
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("bands"))
    )
    value_counts = (
        with_in_range(readings, rules)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("in_range").alias("checked_values"),
            count_if(~col("in_range")).alias("rejected_values"),
        )
    )
    finding = (
        when(col("inverted_rules") > 0, "inverted")
        .when(2 * col("rejected_values") > col("checked_values"), "rejects_most")
        .when(col("strategies") > 1, "strategy_conflict")
        .when(col("unknown_strategies") > 0, "unknown_strategy")
        .when(col("bands") < col("rules"), "redundant")
        .otherwise("ok")
    )
    metrics = rule_counts.join(band_counts, list(SERIES_KEYS), "left").join(
        value_counts, list(SERIES_KEYS), "left"
    )
    return metrics.fillna(0).withColumn("finding", finding)


def select_one_band_per_series(rules: DataFrame) -> DataFrame:
    """Select the lowest band per series, after dropping rules with a NaN bound and swapping inverted bounds."""
    band = struct(
        least("low", "high").alias("low"), greatest("low", "high").alias("high")
    )
    numeric_rules = rules.filter(~isnan("low") & ~isnan("high"))
    return (
        numeric_rules.groupBy(*SERIES_KEYS)
        .agg(F.min(band).alias("band"))
        .select(*SERIES_KEYS, "band.*")
    )


def with_slot_join_keys(readings: DataFrame) -> DataFrame:
    """Return usable readings with non-null series keys and a ``slot``, the keys for joining uploads to the store."""
    return usable(readings.dropna(subset=SERIES_KEYS)).withColumn(
        "slot", floor_to("t", CADENCE_SECONDS)
    )


def reconcile_uploads(uploads: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare usable uploaded readings with the stored ``readings`` in the same slot, returning one row per file.

    A reading is ``new`` if its slot is empty, ``confirming`` if its value is within the stored range, and otherwise
    ``contradicting``. Many contradictions suggest that the file belongs to another meter. ``unusable`` counts
    the elements and lines that lack a series, timestamp or finite value. A file is ``rejected`` if its format is
    unknown, or if it is JSON but not a complete array of objects.
    """
    join_keys = [*SERIES_KEYS, "slot"]
    parsed = materialize(parse_uploaded_rows(uploads))
    uploaded_values = (
        with_slot_join_keys(parsed.filter(~col("rejected")))
        .groupBy("file_id", *join_keys, "value")
        .count()
    )
    stored_ranges = (
        with_slot_join_keys(readings)
        .groupBy(*join_keys)
        .agg(F.min("value").alias("least"), F.max("value").alias("most"))
    )
    # For small uploads, Spark pushes this semi join below the aggregation, which avoids shuffling the store.
    matched_ranges = stored_ranges.join(
        uploaded_values.select(*join_keys), join_keys, "left_semi"
    )
    is_in_range = col("value").between(col("least"), col("most"))
    categories = {
        "readings": lit(True),
        "new": is_in_range.isNull(),
        "confirming": is_in_range,
        "contradicting": ~is_in_range,
    }
    count_exprs = {
        name: F.sum(when(condition, col("count")))
        for name, condition in categories.items()
    }
    category_counts = (
        uploaded_values.join(matched_ranges, join_keys, "left")
        .groupBy("file_id")
        .agg(*alias_columns(count_exprs))
    )

    file_stats = parsed.groupBy("file_id").agg(
        count("*").alias("rows"), bool_or("rejected").alias("has_rejects")
    )
    file_format = col("file_format")
    is_rejected = ~file_format.isin(*FILE_FORMATS) | (
        (file_format == "json") & is_true(col("has_rejects"))
    )
    unusable_count = when(is_rejected, 0).otherwise(col("rows") - col("readings"))
    files = (
        uploads.select("file_id", "file_format")
        .join(category_counts, "file_id", "left")
        .join(file_stats, "file_id", "left")
    )
    return files.fillna(0).select(
        "file_id",
        *categories,
        unusable_count.alias("unusable"),
        is_rejected.alias("rejected"),
    )
