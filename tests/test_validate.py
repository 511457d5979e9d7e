"""Record validation: the rule cases, strict JSON edges and a brute-force comparison."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

import feed_oracle
from helpers import AS_OF_2024, payload, records
from museflow import config
from museflow.operators import validate
from museflow.plans import feed


def reasons(spark, payloads, as_of=AS_OF_2024):
    df = validate.validate_messages(records(spark, payloads), as_of=as_of)
    got = {r.msg_id: r.reject_reason for r in df.collect()}
    return [got[i + 1] for i in range(len(payloads))]


# One literal of every JSON kind, whole numbers on both sides of each bound, and numbers too long for 64 bits.
LITERALS = ["-2", "-1", "0", "1", "3", "4", "5", "6", "44", "2.0", "2e0", "0.25", "true", "false", "null", "[2]", '{"n": 2}',
            '""', '"2"', '"005"', '"6"', '"-0"', '"2 "', '"two"', '"\u0662"', "12345678901234567890.0", "1" * 41, '"' + "9" * 25 + '"']


def whole_number(literal):
    value = json.loads(literal)
    return value if type(value) is int else None


def val_reason(literal):
    """A rating of 0 to 4, or a request; the payload has no type, which a request needs."""
    value = whole_number(literal)
    return "bad_type" if value == -1 else None if value in range(5) else "bad_val"


def type_reason(literal):
    """Of a request: the number 0 or 1, however written."""
    value = json.loads(literal)
    return None if type(value) in (int, float) and value in (0, 1) else "bad_type"


def site_reason(literal):
    """A whole number or a string of ASCII digits, from 0 to 5."""
    value = json.loads(literal)
    if isinstance(value, bool):
        return "site_boolean"
    if isinstance(value, str):
        if not (value.isascii() and value.isdigit()):
            return "site_not_digits"
        value = int(value)
    elif type(value) is not int:
        return "site_wrong_type"
    return None if 0 <= value <= 5 else "site_out_of_range"


@pytest.mark.parametrize("field, others, reason", [
    ("val", '"site": 4', val_reason), ("type", '"site": 4, "val": -1', type_reason), ("site", '"val": 2', site_reason),
])
def test_each_kind_of_value(spark, field, others, reason):
    payloads = [f'{{"at": "2023-11-05T12:30:00", {others}, "{field}": {x}}}'.encode() for x in LITERALS]
    assert dict(zip(LITERALS, reasons(spark, payloads))) == {x: reason(x) for x in LITERALS}


def test_payload_shapes(spark):
    whole = {"at": "2023-11-05T12:30:00", "site": 2, "val": 0}
    without = [json.dumps({k: v for k, v in whole.items() if k != name}).encode() for name in whole]
    shapes = {None: "null_payload", b" ": "undecodable", b"\xc3(": "undecodable", json.dumps(whole).encode()[:-1]: "undecodable",
              b"17": "not_object", b"[{}]": "not_object", b"true": "not_object", b"{}": "missing_field"}
    shapes |= dict.fromkeys(without, "missing_field")
    assert reasons(spark, list(shapes)) == list(shapes.values())


def test_opening_hours_and_calendar(spark):
    day, tick = datetime(2023, 11, 5), timedelta(microseconds=1)
    opens, closes = (datetime.combine(day, t) for t in (config.OPENS, config.CLOSES))
    times = {t.isoformat(): None for t in (opens, closes, opens + tick, closes - tick)}
    times |= {t.isoformat(): "outside_hours" for t in (opens - tick, closes + tick, day)}
    # The written clock counts, whatever its offset.
    times |= {opens.isoformat() + "-11:00": None, (opens - tick).isoformat() + "+05:30": "outside_hours"}
    # Years start at 1, and days must exist.
    times |= {"0001-05-01T10:00:00": None, "0000-05-01T10:00:00": "bad_timestamp", "2023-02-29T10:00:00": "bad_timestamp",
              "2023-11-05T10:60:00": "bad_timestamp", "05.11.2023 10:00": "bad_timestamp", "": "bad_timestamp"}
    assert dict(zip(times, reasons(spark, [payload(at=t) for t in times]))) == times


def test_strict_json_edges(spark):
    # Made-up payloads around the strict JSON reader.
    body = '{"at":"2024-01-01T10:00:00","site":1,"val":3'
    cases = [
        (body + "} trailing", "undecodable"),
        (body + "}}", "undecodable"),
        (body + "},5", "undecodable"),
        (body + "}]", "undecodable"),
        ("﻿" + body + "}", "undecodable"),
        (body.replace('"', "'") + "}", "undecodable"),
        ('{at:"2024-01-01T10:00:00","site":1,"val":3}', "undecodable"),
        ("  " + body + "}\n", None),
        (body + ',"val":9}', "bad_val"),
        ('{"val":9,' + body[1:] + "}", None),
        (body + ',"x":NaN}', None),
        (body + ',"x":-Infinity}', None),
        (body + ',"x":"NaN"}', None),
        (body.replace('"val":3', '"val":NaN') + "}", "bad_val"),
        (body.replace('"site":1', '"site":Infinity') + "}", "site_wrong_type"),
        (body + ',"x":-NaN}', "undecodable"),
        (body + ',"x":NaNa}', "undecodable"),
        (body + ',"d":"' + "x" * 5000 + '"}', None),
    ]
    got = reasons(spark, [c.encode() for c, _ in cases])
    for (text, want), have in zip(cases, got):
        assert have == want, text[:80]
        python_reason = feed_oracle.check(text.encode(), AS_OF_2024)["reason"]
        assert python_reason == want, text[:80]


def test_time_parts(spark):
    # A made-up payload written with an offset.
    df = validate.annotate_records(
        records(spark, [payload(at="2024-01-01T10:00:00.25+09:00")]), as_of=AS_OF_2024
    ).select("wall_clock", "instant", "offset_kind").first()
    assert df.wall_clock == datetime(2024, 1, 1, 10, 0, 0, 250000)
    assert df.instant.astimezone(timezone.utc) == datetime(2024, 1, 1, 1, 0, 0, 250000, tzinfo=timezone.utc)
    assert df.offset_kind == "offset"


def test_future_edge(spark):
    as_of = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)
    edge = as_of + timedelta(minutes=5)
    at1 = edge.strftime("%Y-%m-%dT%H:%M:%S.%f")
    at2 = (edge + timedelta(microseconds=1)).strftime("%Y-%m-%dT%H:%M:%S.%f")
    got = reasons(spark, [payload(at=at1), payload(at=at2)], as_of=as_of)
    assert got == [None, "future"]


def _expected_reasons(path):
    table = pq.read_table(path).to_pydict()
    return {m: feed_oracle.check(v)["reason"] for m, v in zip(table["msg_id"], table["value"])}


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_brute_force(spark, data_root, which):
    folder = f"{data_root}/{which}"
    expected = _expected_reasons(f"{folder}/kiosk_messages.parquet")
    got = {r.msg_id: r.reject_reason for r in feed.validate_messages(spark, folder).collect()}
    assert got == expected


def test_valid_events_typed(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/kiosk_messages.parquet").to_pydict()
    expected = {}
    for m, v in zip(table["msg_id"], table["value"]):
        out = feed_oracle.check(v)
        if out["reason"] is None:
            expected[m] = out["event"]
    got = {
        r.msg_id: (r.at.astimezone(timezone.utc), r.site, r.val, r.type)
        for r in feed.valid_events(spark, odd_dir).collect()
    }
    assert got == expected


def test_reasons_cover_every_record(spark, odd_dir):
    counts = feed.reject_reason_counts(spark, odd_dir).collect()
    distinct = spark.read.parquet(f"{odd_dir}/kiosk_messages.parquet").select("msg_id").distinct().count()
    assert sum(r.records for r in counts) == distinct
    assert abs(sum(r.share for r in counts) - 1.0) < 1e-9


def test_no_python_in_validation_plan(spark, odd_dir):
    plan = feed.validate_messages(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_check_site_values(spark):
    # Made-up payloads.
    df = validate.annotate_records(records(spark, [payload(site="03"), payload(site=7), payload(site="x")]))
    rows = {r.msg_id: (r.site_status, r.site_value) for r in df.select("msg_id", "site_status", "site_value").collect()}
    assert rows == {1: (None, 3), 2: ("site_out_of_range", None), 3: ("site_not_digits", None)}


def test_payload_helper_is_json():
    assert json.loads(payload(val=...)) == {"at": "2024-01-01T10:00:00", "site": 1}
