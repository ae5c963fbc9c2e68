"""Scheduled projects, late runs, repairs, erasure and as-known lookups on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from histora.operators.backfill import history_from_extracts
from histora.operators.checks import history_violations
from histora.operators.known_at import value_now_and_then
from histora.operators.late_run import fit_late_run
from histora.operators.stage import stage
from histora.plans import corrections, employee, reports
from histora.plans.dimension_job import DimensionStore
from histora.plans.schedule import Project
from histora.plans.snapshot import run_snapshot, staged_types
from histora.plans.store import HistoryStore
from histora.session import new_workspace
from histora.sources.tables import EMPLOYEE_EXTRACT, EMPLOYEE_HISTORY, SUPPLIER_EXTRACT
from histora.plans.supplier import SUPPLIER

WEEKS = [dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(5)]


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def extract(spark):
    """200 made-up suppliers with every mix of three names and absence over five runs."""
    chance = random.Random(12)
    rows = [(i, chance.choice([None, "a", "b"]), week) for i in range(200) for week in WEEKS if chance.random() < 0.75]
    return spark.createDataFrame(rows, SUPPLIER_EXTRACT).cache()


def test_project_continues_in_new_sessions(spark, extract):
    root = new_workspace(spark, "project")
    one_run = [extract.where(F.col("run_ts") == F.lit(week.isoformat()).cast("timestamp_ntz")) for week in WEEKS]
    repeated = one_run[2].unionByName(one_run[2].limit(1))
    for week, run in zip(WEEKS[:4], (one_run[0], one_run[1], repeated, one_run[3])):
        Project(spark, root, {"supplier": SUPPLIER}).start(week, {"supplier": run})
    project = Project(spark, root, {"supplier": SUPPLIER})
    audit = {(r["run_ts"], r["table_name"]): r for r in project.audit().collect()}
    assert [audit[w, "supplier_history"]["status"] for w in WEEKS[:4]] == ["created", "refreshed", "rejected", "refreshed"]
    history, dimension = project.table("supplier_history"), project.table("supplier_dimension")
    want = run_snapshot(spark, one_run[0].unionByName(one_run[1]).unionByName(one_run[3]), SUPPLIER, new_workspace(spark, "all"))
    assert _rows(history) == _rows(want.history())
    for name, table in (("supplier_history", history), ("supplier_dimension", dimension)):
        last = audit[WEEKS[3], name]
        assert (last["row_count"], last["open_rows"]) == (table.count(), table.where("current_flag = 'Y'").count())
    before = _rows(history), _rows(dimension), _rows(project.audit())
    Project(spark, root, {"supplier": SUPPLIER}).start(WEEKS[3], {"supplier": one_run[3]})
    again = Project(spark, root, {"supplier": SUPPLIER})
    assert before == (_rows(again.table("supplier_history")), _rows(again.table("supplier_dimension")), _rows(again.audit()))


@pytest.mark.parametrize("missed", [0, 2, 4])
def test_late_run_gives_the_history_it_would_have_made_on_time(spark, extract, missed):
    others = [w for w in WEEKS if w != WEEKS[missed]]
    known = history_from_extracts(extract, SUPPLIER, others).cache()
    following = next((w for w in others if w > WEEKS[missed]), None)
    run = extract.where(F.col("run_ts") == F.lit(WEEKS[missed].isoformat()).cast("timestamp_ntz"))
    largest = known.agg(F.max("supplier_key")).first()[0]
    fitted, retired = fit_late_run(known, stage(run, SUPPLIER), SUPPLIER, WEEKS[missed], following, largest)
    fitted = fitted.cache()
    on_time = history_from_extracts(extract, SUPPLIER, WEEKS)
    assert _rows(fitted.drop("supplier_key")) == _rows(on_time.drop("supplier_key").select(fitted.columns[1:]))
    old = {(r["supplier_id"], r["valid_from"]): r["supplier_key"] for r in known.collect()}
    new = {(r["supplier_id"], r["valid_from"]): r for r in fitted.collect()}
    assert all(new[k]["supplier_key"] == old[k] for k in new.keys() & old.keys())
    added = sorted(new.keys() - old.keys(), key=lambda k: (k[1], k[0]))
    assert [new[k]["supplier_key"] for k in added] == list(range(largest + 1, largest + 1 + len(added)))
    replaced = {r["supplier_key"]: r["replaced_by"] for r in retired.collect()}
    assert set(replaced) == {old[k] for k in old.keys() - new.keys()}
    for supplier_id, start in old.keys() - new.keys():
        (valid,) = [r for (i, s), r in new.items() if i == supplier_id and s <= start and (r["valid_to"] is None or start < r["valid_to"])]
        assert replaced[old[supplier_id, start]] == valid["supplier_key"]


def test_repair_leaves_clean_chains(spark, small):
    imported = employee.imported_history(spark, small)
    day = [dt.datetime(2022, 1, d) for d in range(1, 9)]
    made = [  # made up: key, id, start, end
        (9001, 1, day[0], day[4]), (9002, 1, day[2], None), (9003, 1, day[2], day[3]), (9004, 1, day[5], day[5]), (9005, 1, day[6], day[7]),
    ]
    rows = spark.createDataFrame([(k, i, "ß", None, a, a, b, None) for k, i, a, b in made], EMPLOYEE_HISTORY)
    repaired, removed = corrections.repair_history(imported.unionByName(rows), "employee_id", "employee_key", employee.NAMES)
    found = {r["employee_key"]: r for r in repaired.where("employee_id = 1").collect()}
    assert {k: (r["valid_from"], r["valid_to"], r["current_flag"]) for k, r in found.items()} == {
        9001: (day[0], day[2], "N"), 9003: (day[2], day[3], "N"), 9005: (day[6], day[7], "N"),
    }
    assert found[9001]["employee_first_name"] == "SS"
    assert {(r[0], r[1]) for r in removed.collect()} >= {(9002, "same_start"), (9004, "empty")}
    assert history_violations(repaired, "employee_id", "employee_key").count() == 0
    twice, nothing = corrections.repair_history(repaired, "employee_id", "employee_key", employee.NAMES)
    assert _rows(twice) == _rows(repaired) and nothing.count() == 0


def test_erased_names_are_nowhere_and_the_history_goes_on(spark):
    """Secretia left in January; the names are made up for the test."""
    rows = [(1, "Secretia", "Gone", None, WEEKS[0], WEEKS[0]), (2, "Stays", "Here", None, WEEKS[0], WEEKS[0])]
    rows += [(2, "Stays", name, None, week, week) for week, name in zip(WEEKS[1:], ("Here", "Now", "Now", "Later"))]
    extract = spark.createDataFrame(rows, EMPLOYEE_EXTRACT)
    spec, root = employee.EMPLOYEE, new_workspace(spark, "named")
    store = HistoryStore(spark, f"{root}/history", spec, staged_types(extract, spec))
    run_snapshot(spark, extract.where(F.col("run_ts") < F.lit(WEEKS[4].isoformat()).cast("timestamp_ntz")), spec, "", store=store)
    dimension = DimensionStore(spark, f"{root}/dimension", spec, history=store.history).follow(store)
    before = store.history().drop(*employee.NAMES, "row_hash").collect(), dimension.version().select(employee.DIM_COLUMNS).drop(*employee.NAMES).collect()
    done = corrections.erase_departed(store, dimension, f"{root}/erased", WEEKS[2], employee.NAMES)
    after = done.history.history(), done.dimension.version()
    assert sorted(before[0]) == sorted(after[0].drop(*employee.NAMES, "row_hash").collect())
    assert sorted(before[1]) == sorted(after[1].select(employee.DIM_COLUMNS).drop(*employee.NAMES).collect())
    names = {(r["employee_id"], r["employee_first_name"], r["employee_last_name"]) for r in after[0].collect()}
    assert names == {(1, "N/A", "N/A"), (2, "STAYS", "HERE"), (2, "STAYS", "NOW")}
    assert [r["employee_id"] for r in done.log.collect()] == [1]
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    assert stored.where("employee_first_name = 'SECRETIA'").count() == 0
    run_snapshot(spark, extract, spec, "", store=done.history)  # only the last run is new
    assert done.history.history().where("employee_last_name = 'LATER'").count() == 1
    assert done.dimension.follow(done.history).version().count() == done.history.history().count() + 1


def test_values_now_and_then_equal_brute_force(spark):
    """Half of all rows belong to one key, so it spans several partitions."""
    chance = random.Random(3)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=chance.randrange(4000))
    key = lambda: chance.choice([7, chance.randrange(12)])
    changes, asked = [], []
    for i in range(1500):
        at = moment()
        changes.append((key(), at, i, at + dt.timedelta(minutes=chance.choice([0, 1, 900, 3000])), chance.choice([None, "a", "b", "c"])))
        at = moment()
        asked.append((key(), at, i, at + dt.timedelta(minutes=chance.choice([0, 5, 2000]))))
    changes.append(changes[0])
    want = {}
    for k, at, i, loaded in asked:
        earlier = sorted((c[1:] for c in changes if c[0] == k and c[1] <= at), key=lambda c: c[:2])
        then = [c for c in earlier if c[2] <= loaded]
        want[i] = (earlier[-1][3] if earlier else None, then[-1][3] if then else None)
    shape = "key long, at timestamp_ntz, id long, arrived timestamp_ntz"
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = value_now_and_then(spark.createDataFrame(changes, shape + ", value string"), spark.createDataFrame(asked, shape)).collect()
    finally:
        spark.conf.unset(setting)
    assert {r["id"]: (r["now"], r["then"]) for r in found} == want and len(found) == len(asked)


def test_presence_merges_overlapping_versions(spark):
    day = dt.datetime
    rows = [  # made up: id, start, end
        (1, day(2024, 1, 1), day(2024, 3, 5)), (1, day(2024, 2, 1), day(2024, 4, 1)), (1, day(2024, 4, 1), None),
        (2, day(2024, 1, 10), day(2024, 1, 20)), (3, day(2024, 1, 10), day(2024, 2, 10)), (3, day(2024, 3, 10), day(2024, 5, 1)),
    ]
    months = reports.monthly_presence(spark.createDataFrame(rows, "id long, valid_from timestamp_ntz, valid_to timestamp_ntz"), "id")
    found = [tuple(r)[1:] for r in months.orderBy("month").collect()]
    assert found == [(1, 1, 0, 2), (2, 0, 1, 1), (1, 1, 0, 2), (2, 0, 1, 1), (1, 0, 0, 1)]
