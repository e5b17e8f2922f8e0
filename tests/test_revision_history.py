"""Revision history of incidents: spans, and stored batches in any order."""

from __future__ import annotations

import re

import pytest

from quarry.plans import incident_intake as intake
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(intake.incident_revision_history(spark, data_dir), data_dir,
                      intake.INCIDENT_REVISION_HISTORY_SQL)


SCHEMA = "id long, updated_on string, date string, iucr string, primary_type string, beat string, arrest boolean"


def test_copies_and_odd_rows(spark):
    """Incident rows made up for the test: copies of the first, a middle and the last revision, and texts that are no times."""
    row = lambda id, day, date=None, beat="0421": (id, day and f"01/{day} 01:00:00 PM", date, "0110", "X", beat, None)
    rows = [row(1, "01/2020"), row(1, "02/2020", beat=None), row(1, "03/2020", "?", "x")] * 3 + [
        row(2, None), row(2, "32/2020"), row(3, "05/2020"), row(None, "01/2020"), row(None, "02/2020"), row(None, "02/2020")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = intake.revision_history(table)
    assert sorted((r.id or 0, r.valid_from.day, r.valid_to and r.valid_to.day, r.date, r.beat) for r in got.collect()) == [
        (0, 1, 2, None, "0421"), (0, 2, None, None, "0421"),
        (1, 1, 2, None, "0421"), (1, 2, 3, None, None), (1, 3, None, "?", "x"), (3, 5, None, None, "0421")]
    assert_same_rows(rows_of_spark(got), rows_of_spark(intake.revision_history(table, placed=True).select(got.columns)))


def test_revisions_are_shuffled_once_and_without_texts(spark, sf001, capsys):
    intake.incident_revision_history(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    intake.weekly_counts_as_known_job(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(moved) == 2 and not any(re.search(r"\b(date|beat)#", columns) for columns in moved)


def test_late_and_replayed_batches(spark, scratch):
    # Incident rows made up for the test: the middle revision arrives last.
    revisions = [(1, f"01/0{day}/2020 01:00:00 PM", None, "0110", "X", "0421", day == 3) for day in (1, 3, 2)]
    path = f"{scratch}/history"
    assert intake.read_history(spark, path).isEmpty()
    for batch_id in (0, 1, 2, 1):
        intake.apply_history_batch(spark.createDataFrame([revisions[batch_id]], SCHEMA), path, batch_id)
    got = rows_of_spark(intake.read_history(spark, path))
    assert_same_rows(got, rows_of_spark(intake.revision_history(spark.createDataFrame(revisions, SCHEMA))))
    spans = sorted((start.day, end and end.day) for _, start, end, *_ in got)
    assert spans == [(1, 2), (2, 3), (3, None)]
