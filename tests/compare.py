"""Row-multiset comparison of a Spark result with expected rows (floats to 6 decimals, times as naive UTC)."""

from __future__ import annotations

import datetime
import decimal
import json
import math


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def json_norm(value):
    return json.dumps(json.loads(value), sort_keys=True) if isinstance(value, str) else value


def rows(records, json_columns=()):
    out = []
    for record in records:
        values = record.asDict() if hasattr(record, "asDict") else dict(record)
        out.append(tuple(json_norm(v) if k in json_columns else norm(v) for k, v in values.items()))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got, want):
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; "
                             f"only expected: {only_want}")
