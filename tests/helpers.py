"""Small builders shared by the tests."""

import json
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from museflow import schemas

BASE = {"at": "2024-01-01T10:00:00", "site": 1, "val": 3}
AS_OF_2024 = datetime(2024, 2, 1, tzinfo=timezone.utc)
BROKER_TS = datetime(2024, 1, 1, 10, 0, 5, tzinfo=timezone.utc)


def payload(**changes) -> bytes:
    """The base payload with keys changed (a value of ... removes the key)."""
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc).encode()


def records(spark: SparkSession, payloads, msg_key: str | None = "ksk-1", broker_ts=BROKER_TS) -> DataFrame:
    """Raw records, one per payload (bytes or None), msg_id 1, 2, ..."""
    rows = [
        (i + 1, 0, i, broker_ts, msg_key, bytearray(p) if p is not None else None)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.RECORD_SCHEMA)


def as_multiset(rows, columns=None):
    if columns is None:
        return Counter(tuple(r) for r in rows)
    return Counter(tuple(r[c] for c in columns) for r in rows)
