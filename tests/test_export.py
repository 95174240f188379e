"""Exported JSON lines parse back to the exported rows."""

import datetime as dt
import json

from dinerank import jobs


def _value(v):
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return v
    return v


def test_json_lines_round_trip(spark, small):
    exported = {r["rank"]: json.loads(r["json"]) for r in jobs.export_recommendations_json(spark, small).collect()}
    rows = {r["rank"]: r.asDict() for r in jobs.recommendations(spark, small).collect()}
    assert exported.keys() == rows.keys()
    for rank, row in rows.items():
        doc = exported[rank]
        assert set(doc) == {k.lower() for k in row if k != "rank"}
        for k, v in row.items():
            if k == "rank":
                continue
            got = _value(doc[k])
            if isinstance(v, float):
                assert abs(got - v) < 1e-9, k
            else:
                assert got == v, k
