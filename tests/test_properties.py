"""Random run sequences against a brute-force model of history keeping.

Runs hold random subsets of a few keys with values drawn from a tiny
alphabet (NULL included), so keys appear, change, vanish and return. The
model applies each run in plain Python; the library must agree exactly, and
its history must satisfy the structural laws.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from histora.plans.snapshot import run_snapshot
from histora.session import new_workspace
from histora.spec import ScdSpec

SPEC = ScdSpec(key=("id",), tracked=("a", "b"), surrogate_key="sk", upper=("a", "b"))
VALUES = st.sampled_from([None, "x", "X", "y", "x|y"])
RUN = st.dictionaries(st.integers(1, 6), st.tuples(VALUES, VALUES), max_size=6)


def model(runs):
    open_, versions, next_key = {}, [], 1
    for t, rows in runs:
        fresh = []
        for key, vals in rows.items():
            if key in open_ and open_[key]["raw"] == vals:
                continue
            if key in open_:
                open_.pop(key)["valid_to"] = t
            fresh.append(key)
        for key in [k for k in open_ if k not in rows]:
            open_.pop(key)["valid_to"] = t
        for key in sorted(fresh):
            v = {"id": key, "raw": rows[key], "sk": next_key, "valid_from": t, "valid_to": None}
            next_key += 1
            versions.append(v)
            open_[key] = v
    return sorted(
        (v["sk"], v["id"], *[None if x is None else x.upper() for x in v["raw"]], v["valid_from"], v["valid_to"])
        for v in versions
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RUN, min_size=1, max_size=4))
def test_history_matches_model(spark, runs):
    timed = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * i), rows) for i, rows in enumerate(runs)]
    data = [(k, a, b, t) for t, rows in timed for k, (a, b) in rows.items()]
    extract = spark.createDataFrame(data, "id bigint, a string, b string, run_ts timestamp_ntz")
    # An empty run leaves no row, so it cannot be seen; the model skips it too.
    timed = [(t, rows) for t, rows in timed if rows]
    store = run_snapshot(spark, extract, SPEC, new_workspace(spark, "prop"))
    rows = store.history().collect()
    got = sorted((r["sk"], r["id"], r["a"], r["b"], r["valid_from"], r["valid_to"]) for r in rows)
    assert got == model(timed)
    # Laws: one open version per key, flag 'Y' exactly when open, dense keys,
    # no overlapping versions of a key.
    open_keys = [r["id"] for r in rows if r["valid_to"] is None]
    assert len(open_keys) == len(set(open_keys))
    assert all((r["current_flag"] == "Y") == (r["valid_to"] is None) for r in rows)
    assert sorted(r["sk"] for r in rows) == list(range(1, len(rows) + 1))
    by_key = {}
    for r in rows:
        by_key.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_key.values():
        spans.sort()
        for (f1, t1), (f2, _) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2
    last = timed[-1][1] if timed else {}
    assert sorted(open_keys) == sorted(last)


CHANGE = st.tuples(
    st.sampled_from([1, 2, None]),             # employee id (NULL is quarantined)
    st.sampled_from(["I", "U", "D", " u", "d", "X", None]),
    st.integers(0, 6),                         # commit minute (ties happen)
    st.sampled_from([None, "ann", "Ann", "bo"]),
)


def change_model(rows):
    """Versions replayed in plain Python from (change_id, id, op, minute, name)."""
    valid = {}
    for cid, key, op, minute, name in rows:
        op = op.strip().upper() if op is not None else None
        if key is None or op not in ("I", "U", "D"):
            continue
        best = valid.get((key, minute))
        if best is None or cid > best[0]:
            valid[(key, minute)] = (cid, op, name)
    versions = []
    for key in sorted({k for k, _ in valid}):
        open_version = None
        for minute in sorted(m for k, m in valid if k == key):
            _, op, name = valid[(key, minute)]
            if op == "D":
                if open_version is not None:
                    open_version["valid_to"] = minute
                    open_version = None
                continue
            if open_version is not None and open_version["name"] == name:
                continue
            if open_version is not None:
                open_version["valid_to"] = minute
            open_version = {"id": key, "name": name, "valid_from": minute, "valid_to": None}
            versions.append(open_version)
    return sorted(
        ((v["id"], None if v["name"] is None else v["name"].upper(), v["valid_from"], v["valid_to"]) for v in versions),
        key=repr,
    )
