"""A small made-up change log with odd rows, decoded and summarised, against rows worked out by hand.

Every message here is invented for the test.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from freshet.operators.decode import (
    classify_user_changes,
    decode_event_changes,
    decode_user_changes,
    rejected_messages,
)
from freshet.operators.gold import daily_user_activity
from freshet.operators.quality import not_null_checks
from freshet.operators.versions import active_users
from freshet.sources.schemas import MESSAGE

USERS = "postgres.public.users"
EVENTS = "mongo.commerce.events"
T0 = datetime(2026, 1, 10, 9, 0, tzinfo=timezone.utc)


def micros(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)


def user_change(op, ts_ms, after=None, before=None):
    return json.dumps({"before": before, "after": after, "source": {"ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms})


def user(uid, name, email, updated="2026-01-01 00:00:00"):
    return {"user_id": uid, "full_name": name, "email": email, "created_at": micros("2025-12-01 00:00:00"),
            "updated_at": micros(updated) + 250_000}


def document_change(op, ts_ms, oid, uid=None, ts=None, metadata=None):
    doc = None
    if op != "d":
        body = {"_id": {"$oid": oid}, "event_type": "page_view", "metadata": metadata or {"amount": "12.50"}}
        if uid is not None:
            body["user_id"] = uid
        if ts is not None:
            body["ts"] = {"$date": int(datetime.fromisoformat(ts).replace(tzinfo=timezone.utc).timestamp() * 1000)}
        doc = json.dumps(body)
    return json.dumps({"after": doc, "source": {}, "op": op, "ts_ms": ts_ms})


def oid_key(oid):
    return json.dumps({"id": json.dumps({"$oid": oid})})


def messages(spark, topic, rows):
    data = [(key, value, topic, 0, offset, T0) for offset, key, value in rows]
    return spark.createDataFrame(data, MESSAGE)


def k(uid):
    return json.dumps({"user_id": uid})


def user_log(spark):
    return messages(spark, USERS, [
        (0, k(1), user_change("r", 1000, user(1, "Ann", "ann@example.com"))),
        (1, k(2), user_change("c", 2000, user(2, "Bob", "bob@example.com"))),
        (2, k(1), user_change("u", 3000, user(1, "Ann B", "ann@example.com", "2026-01-02 10:00:00"))),
        (2, k(1), user_change("u", 3000, user(1, "Ann B", "ann@example.com", "2026-01-02 10:00:00"))),  # read twice
        (3, k(2), user_change("d", 4000, None, {"user_id": 2, "full_name": None, "email": None})),
        (4, k(2), None),  # tombstone
        (5, k(3), "{bad"),
        (6, k(0), user_change("c", 5000, user(0, "  Zero ", "ZERO@Example.COM"))),
        (7, k(1), user_change("u", 3000, user(1, "Ann C", "ann.c@example.com", "2026-01-03 10:00:00"))),  # same ts_ms
        (8, None, "null"),
        (9, k(4), user_change("u", 6000, {"full_name": "no key"})),
    ])


def event_log(spark):
    return messages(spark, EVENTS, [
        (0, oid_key("a1"), document_change("c", 10, "a1", 1, "2026-01-10 10:00:00.900")),
        (1, oid_key("a2"), document_change("c", 11, "a2", 1, "2026-01-10 12:30:00")),
        (2, oid_key("a3"), document_change("c", 12, "a3", 2, "2026-01-10 11:00:00")),
        (3, oid_key("a4"), document_change("c", 13, "a4", 0, "2026-01-11 08:00:00")),
        (3, oid_key("a4"), document_change("c", 13, "a4", 0, "2026-01-11 08:00:00")),  # read twice
        (4, oid_key("a1"), document_change("u", 14, "a1", 1, "2026-01-10 10:00:00.900", {"amount": "13.00"})),
        (5, oid_key("a2"), document_change("d", 15, "a2")),
        (6, oid_key("a5"), document_change("c", 16, "a5", None, "2026-01-10 13:00:00")),
        (7, oid_key("a6"), ""),
        (8, oid_key("a7"), json.dumps({"after": "not json", "op": "c", "ts_ms": 17})),
    ])


def test_daily_activity_by_hand(spark):
    users = decode_user_changes(user_log(spark))
    events = decode_event_changes(event_log(spark))
    got = sorted(tuple(r) for r in daily_user_activity(events, users).collect())
    assert got == [
        (date(2026, 1, 10), 1, "Ann C", "ann.c@example.com", 3, datetime(2026, 1, 10, 12, 30)),
        (date(2026, 1, 11), 0, "  Zero ", "ZERO@Example.COM", 1, datetime(2026, 1, 11, 8, 0)),
    ]


def test_current_users_by_hand(spark):
    got = sorted(tuple(r) for r in active_users(decode_user_changes(user_log(spark))).collect())
    assert got == [
        (0, "  Zero ", "ZERO@Example.COM", datetime(2026, 1, 1)),
        (1, "Ann C", "ann.c@example.com", datetime(2026, 1, 3, 10, 0)),
    ]


def test_delete_marker_and_rejects(spark):
    silver = decode_user_changes(user_log(spark))
    marker = silver.where("is_deleted = 1").collect()
    assert [(r.user_id, r.full_name, r.email, r.updated_at) for r in marker] == [(2, "", "", datetime(1970, 1, 1))]
    assert silver.count() == 6
    reasons = {(r.offset, r.reason) for r in rejected_messages(classify_user_changes(user_log(spark))).collect()}
    assert reasons == {(5, "not_object"), (9, "no_key")}


def test_strict_decoding_lets_not_null_fail(spark):
    log = messages(spark, USERS, [(0, None, user_change("c", 1, {"user_id": 5, "email": "x@example.com"}))])
    checks = {r.column_name: r.failures for r in not_null_checks(decode_user_changes(log, strict=True),
                                                                 ["user_id", "full_name", "email"]).collect()}
    assert checks == {"user_id": 0, "full_name": 1, "email": 0}
    lenient = decode_user_changes(log).first()
    assert lenient.full_name == ""
