"""Jobs that validate readings for publication and deliver them downstream."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.operators.records import flatten, utf8_text
from meterline.operators.upkeep import select_one_band_per_series
from meterline.plans import settlement
from meterline.plans.publishing import PublicationStore
from meterline.plans.recheck import RuleCheckedStore
from meterline.plans.replay import replay
from meterline.queries import shared_sql as sql
from meterline.sources import dataset
from meterline.sources.scratch import create_scratch_folder


def publish_checked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned readings and report the status and the published and held row counts per series and hour.

    An hour is withheld if it has no valid timestamp, if under 95% of its rows pass validation, or if under 20% of
    them were measured. Otherwise, the rows that pass validation are published.
    """
    publication = PublicationStore(spark, create_scratch_folder(spark).path)
    publication.publish(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )
    return publication.report()


PUBLISH_CHECKED_HOURS_SQL = f"""
WITH {sql.cleaned("meter_readings")},
narrowed AS (SELECT * REPLACE (value::FLOAT AS value) FROM cleaned),
{sql.checked("narrowed")},
marks AS (
    SELECT device_id, signal_name, t_measurement, all_tests_passed, false AS measured FROM checked
    UNION ALL
    SELECT device_id, signal_name, t_measurement, NULL, true FROM meter_readings WHERE value IS NOT NULL
)
SELECT device_id, signal_name, CASE WHEN t >= 0 AND t < 1e10 THEN 3600 * floor(t / 3600)::BIGINT END AS hour_start,
       count(all_tests_passed) AS cleaned_rows, count(*) FILTER (all_tests_passed) AS passed_rows,
       count(*) FILTER (measured) AS measured_rows,
       CASE WHEN hour_start IS NULL THEN 'no_time' WHEN 20 * passed_rows < 19 * cleaned_rows THEN 'failing'
            WHEN 5 * measured_rows < cleaned_rows THEN 'too_sparse' ELSE 'published' END AS status,
       if(status = 'published', passed_rows, 0) AS published_rows, cleaned_rows - published_rows AS held_rows
FROM (SELECT *, TRY_CAST(t_measurement AS DOUBLE) AS t FROM marks) GROUP BY device_id, signal_name, hour_start
"""


def recheck_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose validation result changes when the rules are normalized to one band per series.

    Manually maintained rules contain inverted and conflicting bands. This shows how normalizing them affects the
    stored table. Only series whose rules changed are revalidated.
    """
    store = RuleCheckedStore(spark, create_scratch_folder(spark).path)
    rules = dataset.rules(spark, data_dir)
    store.check(dataset.readings(spark, data_dir), rules)
    store.apply_rules(select_one_band_per_series(rules))
    return store.changes()


RECHECK_AFTER_RULE_CHANGE_SQL = f"""
WITH {sql.checked("meter_readings")},
bands AS (
    SELECT device_id, signal_name, min([least(low, high), greatest(low, high)]) AS band
    FROM range_rules WHERE NOT isnan(low) AND NOT isnan(high) GROUP BY ALL
),
rechecked AS (
    SELECT * REPLACE (CASE WHEN value IS NOT NULL
                           THEN coalesce(value::DOUBLE BETWEEN band[1] AND band[2], false) END AS range_ok)
    FROM checked LEFT JOIN bands USING (device_id, signal_name)
)
SELECT t_measurement, t_report, device_id, signal_name, value, test_output AS old_output,
       {sql.TEST_OUTPUT} AS new_output, new_output = 'All checks passed' AS all_tests_passed
FROM rechecked WHERE old_output <> new_output
"""


def replay_readings_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored readings as topic records and return each record with its parsed payload.

    Re-ingesting historical data can rebuild the live tables or test a new version of a streaming job.
    """
    records_dir = create_scratch_folder(spark) / "records"
    replay(dataset.readings(spark, data_dir), records_dir)
    records = (
        spark.read.schema(schemas.RECORDS_SCHEMA)
        .parquet(records_dir)
        .withColumn("payload", utf8_text("msg_value"))
    )
    return flatten(records, "msg_partition", "msg_offset", "payload")


def settle_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate validated energy from all sources per series and quarter hour, with slot counts by source.

    The topic takes precedence, then the store, then uploaded files. Only readings that satisfy their series' range
    rules are used, and the remaining gaps are filled with the series' fill strategy.
    """
    sources = (
        read(spark, data_dir)
        for read in (dataset.records_to_parse, dataset.readings, dataset.uploads)
    )
    return settlement.settle_energy(
        *sources, dataset.rules(spark, data_dir), create_scratch_folder(spark).path
    )


SETTLE_ENERGY_SQL = f"""
WITH {sql.parsed_ctes("coalesce(number, quoted)")}, {sql.UPLOADED_CTES},
gathered AS (
    SELECT 1 AS source, device_id, signal_name, t_measurement, value FROM parsed
    UNION ALL SELECT 2, device_id, signal_name, TRY_CAST(t_measurement AS DOUBLE), value FROM meter_readings
    UNION ALL SELECT 3, device_id, signal_name, t_measurement, value FROM uploaded
),
{sql.timed_ctes("gathered")},
slots AS (
    SELECT device_id, signal_name, 10 * floor(t / 10)::BIGINT AS slot, source, avg(value) AS level
    FROM usable r WHERE {sql.MATCHES_ANY_RULE} GROUP BY device_id, signal_name, slot, source
    QUALIFY source = min(source) OVER (PARTITION BY device_id, signal_name, slot)
),
spans AS (
    SELECT *, lead(slot) OVER w - slot AS span, lead(level) OVER w AS next_level
    FROM slots WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY slot)
),
strategies AS (
    SELECT device_id, signal_name, min(lower(trim(fill_strategy, ' '))) AS strategy FROM range_rules
    WHERE lower(trim(fill_strategy, ' ')) IN ('linear', 'midpoint', 'previous') GROUP BY ALL
),
grid AS (
    SELECT *, CASE WHEN age = 0 OR strategy = 'previous' THEN level
                   WHEN strategy = 'linear' THEN level + (next_level - level) * (age / span)
                   ELSE (level + next_level) / 2 END AS energy
    FROM (SELECT *, unnest(range(0, coalesce(span, 10), 10)) AS age FROM spans)
    LEFT JOIN strategies USING (device_id, signal_name)
)
SELECT device_id, signal_name, (slot + age) // 900 * 900 AS quarter_start,
       count(*) FILTER (age = 0 AND source = 1) AS topic_slots, count(*) FILTER (age = 0 AND source = 2) AS store_slots,
       count(*) FILTER (age = 0 AND source = 3) AS file_slots, count(*) FILTER (age > 0) AS estimated_slots,
       sum(if(age > 0, energy, 0)) AS estimated_energy, sum(energy) AS total_energy
FROM grid GROUP BY ALL
"""
