"""Intake, quarantine and revision merging."""

from __future__ import annotations

from pathlib import Path

import pytest

from quarry.operators import keyed_table
from quarry.plans import incident_intake as intake
from quarry.sources.tables import read_table
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark

CASES = [
    (intake.incident_intake, intake.INCIDENT_INTAKE_SQL),
    (intake.incident_quarantine, intake.INCIDENT_QUARANTINE_SQL),
    (intake.incident_latest_revision, intake.INCIDENT_LATEST_REVISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [(1, "02/30/2010 01:00:00 AM", "01/01/2011 01:00:00 AM", "0421"),
         (2, "01/01/2010 01:00:00 AM", "2011-01-01", "0421"),
         (3, "01/01/2010 01:00:00 AM", "01/01/2011 01:00:00 AM", "421"),
         (3, "01/01/2010 01:00:00 AM", "01/01/2011 01:00:00 AM", "421"),
         (4, "01/01/2010 01:00:00 AM", "01/01/2011 01:00:00 AM", None),
         (5, None, None, "x")],
        "id long, date string, updated_on string, beat string")
    got = sorted((r.id, r.reason) for r in intake.quarantine(raw).collect())
    assert got == [(1, "bad_date"), (2, "bad_updated_on"), (3, "bad_beat"), (3, "bad_beat"),
                   (5, "bad_date")]


def test_intake_writes_partitioned_table_and_rerun_replaces(spark, odd, scratch):
    intake.run_intake(spark, odd, scratch)
    intake.run_intake(spark, odd, scratch)
    table = spark.read.parquet(f"{scratch}/incidents")
    assert table.count() == table.select("id").distinct().count()
    assert table.count() == intake.incident_intake(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == \
        intake.incident_quarantine(spark, odd).count()
    assert dict(table.dtypes)["iucr"] == "string"


def test_revision_upsert_is_order_and_split_independent(spark, odd, scratch):
    raw = read_table(spark, odd, "incidents").select("id", "updated_on", "arrest", "primary_type")
    want = rows_of_spark(intake.latest_revisions(raw))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=7)
    path = f"{scratch}/revisions"
    # Batches out of order; two are replayed, one of them under another id.
    for part, batch_id in ((2, 2), (0, 0), (1, 1), (1, 3), (0, 0)):
        intake.apply_revision_batch(parts[part], path, batch_id)
    assert_same_rows(rows_of_spark(intake.read_revision_table(spark, path)), want)
    keyed_table.compact(spark, path, intake.REVISION_SCHEMA, intake.distinct_revisions)
    assert_same_rows(rows_of_spark(intake.read_revision_table(spark, path)), want)


def test_a_batch_writes_only_its_own_rows(spark, scratch):
    schema = "id long, updated_on string, arrest boolean, primary_type string"
    rows = spark.createDataFrame([(i, "01/01/2010 01:00:00 AM", False, "A") for i in range(200)], schema)
    path = f"{scratch}/revisions"
    intake.apply_revision_batch(rows, path, 0)
    keyed_table.compact(spark, path, intake.REVISION_SCHEMA, intake.distinct_revisions)
    later = spark.createDataFrame([(7, "01/02/2010 01:00:00 AM", True, "B")], schema)
    intake.apply_revision_batch(later, path, 1)
    assert spark.read.parquet(f"{path}/batches/{keyed_table.BATCH}=1").count() == 1
    got = {r.id: r for r in intake.read_revision_table(spark, path).collect()}
    assert len(got) == 200 and got[7].revisions == 2 and got[7].primary_type == "B"


def test_an_unreadable_table_is_not_an_empty_one(spark, scratch):
    """The stored file is deliberately not Parquet."""
    broken = Path(scratch, "batches", f"{keyed_table.BATCH}=0")
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        intake.read_revision_table(spark, scratch).collect()
