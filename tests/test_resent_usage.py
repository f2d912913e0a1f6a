"""Tests for detecting resent events in synthetic usage data where most events are unique."""

import pytest

from tests.executed_plans import collect_plan_metrics
from tollbook.operators.joins import BROADCAST_LIMIT_SETTING
from tollbook.quality.repeats import find_resent_files
from tollbook.schemas import USAGE_FIELDS

UNIQUE_EVENT_COUNT = 2000
EXPECTED = [("mixed", "first", 1, 2.5, 3, False), ("second", "first", 2, 5, 2, True)]


@pytest.fixture
def usage(spark):
    rows = [(i, "first", str(i), "1", "2.5", None) for i in range(UNIQUE_EVENT_COUNT)]
    rows += [
        (5000, "second", "0", "1", "2.5", None),
        *[(5001, "second", "1", "1", "2.5", None)] * 2,
    ]
    rows += [
        (6000, "mixed", "1", "1", "2.5", None),
        (6001, "mixed", "lone", "1", "2.5", None),
    ]
    # Hashing skips nulls, so this event's hash collides with another's even though it is not a duplicate.
    rows += [(6002, "mixed", "2", "1", None, "2.5")]
    return spark.createDataFrame(
        rows,
        f"record_id BIGINT, file_name STRING, {' STRING, '.join(USAGE_FIELDS)} STRING",
    )


def test_unique_event_payloads_are_not_shuffled(usage):
    result_df = find_resent_files(usage)
    assert (
        max(collect_plan_metrics(result_df, "Exchange", "dataSize"))
        < 32 * UNIQUE_EVENT_COUNT
    )
    assert sorted(result_df.collect()) == EXPECTED


def test_saturated_filter_gives_same_result(usage, configure):
    configure(BROADCAST_LIMIT_SETTING, "0")
    with_duplicates_df = usage.union(usage.filter("record_id < 500"))
    assert sorted(find_resent_files(with_duplicates_df).collect()) == EXPECTED
