"""Decoding of broken messages; all payloads here are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from freshet.operators.decode import classify_event_changes, classify_user_changes
from freshet.sources.schemas import MESSAGE

USER = '{"op": "c", "ts_ms": 5, "after": {"user_id": 7}}'
STAMP = datetime(2026, 1, 5)


def messages(spark, values):
    return spark.createDataFrame([(None, v, "t", 0, i, STAMP) for i, v in enumerate(values)], MESSAGE)


@pytest.mark.parametrize("after", [" x", USER, f", {USER}", "]", f"] {USER}", '] , {"_end_of_text": 1}', "}"])
def test_text_after_the_object_is_rejected(spark, after):
    assert classify_user_changes(messages(spark, [USER + after])).first()["_reject"] == "not_object"


def test_white_space_around_the_object_is_accepted(spark):
    row = classify_user_changes(messages(spark, [f" \n{USER}\t "])).first()
    assert (row["_reject"], row["user_id"]) == (None, 7)


@pytest.mark.parametrize("millis,expected", [
    (1_767_571_200_999, datetime(2026, 1, 5)),
    (10 ** 17, datetime(1970, 1, 1)),
    (-(10 ** 17), datetime(1970, 1, 1)),
    (9_223_372_036_854_775_807, datetime(1970, 1, 1)),
])
def test_dates_out_of_range_become_the_epoch(spark, millis, expected):
    document = '{\\"_id\\": {\\"$oid\\": \\"a\\"}, \\"ts\\": {\\"$date\\": %d}}' % millis
    value = '{"op": "c", "ts_ms": 5, "after": "%s"}' % document
    row = classify_event_changes(messages(spark, [value])).selectExpr("_reject", "string(timestamp) t").first()
    assert (row["_reject"], row["t"]) == (None, str(expected))
