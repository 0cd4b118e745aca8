from collections import Counter

from meterline.plans.replay import to_topic_records
from tests.builders import create_df, make_reading


def test_payloads_are_serialized_after_shuffle(spark, capsys):
    to_topic_records(create_df(spark, [make_reading(10, 1)])).explain()
    post_shuffle_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert "json" in post_shuffle_plan.lower() and "payload" not in post_shuffle_plan


def test_duplicate_rows_preserve_signed_zeros(spark, either_size):
    rows = [("-0.0", "-0.0", "d", "s", -0.0), ("0.0", "0.0", "d", "s", 0.0)] * 40
    records = to_topic_records(create_df(spark, rows)).collect()
    assert Counter(record.msg_value.count(b"-0.0") for record in records) == {
        0: 40,
        3: 40,
    }
    assert sorted(record.msg_offset for record in records) == list(range(80))
