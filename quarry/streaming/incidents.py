"""Incident streams: latest revisions, monthly counts and weekly area counts.

Rows arrive by update time, some occurrences years late; every revision counts by its update
time, not its arrival, so the final tables equal the batch jobs over the whole table. Each
micro-batch is appended to a keyed table, and reading resolves the latest row per incident, so
the streams keep no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.datetime import parse_us_timestamp
from quarry.operators import keyed_table
from quarry.operators.dedup import latest_per_key
from quarry.plans.bursts import find_bursts
from quarry.plans.incident_intake import apply_revision_batch, read_revision_table
from quarry.plans.incidents import CURRENT_INCIDENTS_SQL, area_of, weekly_counts
from quarry.streaming import common

# ----- latest revision ------------------------------------------------------------------


def start_latest_revision(spark: SparkSession, source: DataFrame, folder: str, **trigger):
    """Append every micro-batch to the stored revisions."""
    return common.start(source, lambda batch, i: apply_revision_batch(batch, f"{folder}/revisions", i),
                        f"{folder}/checkpoint", output_mode="append", **trigger)


def read_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    return read_revision_table(spark, f"{folder}/revisions")


# ----- counts of current incidents ------------------------------------------------------

CURRENT_SCHEMA = "id long, updated timestamp_ntz, occurred timestamp_ntz, area int"


def append_current(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append the latest update of each incident in the batch, with its occurrence and area."""
    rows = batch.select("id", parse_us_timestamp("updated_on").alias("updated"),
                        parse_us_timestamp("date").alias("occurred"), area_of("beat").alias("area"))
    latest = latest_per_key(rows.where(F.col("updated").isNotNull()), ["id"], [F.col("updated").desc()])
    keyed_table.write_batch(latest, path, batch_id)


def newest_update(rows: DataFrame) -> DataFrame:
    return keyed_table.newest(rows, ["id"], [F.col("updated").desc()])


def start_current_incidents(spark: SparkSession, source: DataFrame, folder: str, **trigger):
    """Keep the table of current incidents that the monthly and weekly counts are read from."""
    return common.start(source, lambda batch, i: append_current(batch, f"{folder}/incidents", i),
                        f"{folder}/checkpoint", output_mode="append", **trigger)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return newest_update(keyed_table.read_batches(spark, f"{folder}/incidents", CURRENT_SCHEMA))


def read_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (_current(spark, folder).where(F.col("occurred").isNotNull())
            .groupBy(F.year("occurred").cast("int").alias("year"), F.month("occurred").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def read_weekly_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_counts(_current(spark, folder))


# ----- bursts ---------------------------------------------------------------------------

#: An incident is late if it occurred this many days before the latest one of earlier batches.
LATE_DAYS = 30


def append_by_lateness(batch: DataFrame, folder: str, batch_id: int, late_days: int = LATE_DAYS) -> None:
    """Append the batch's timely incidents to one table and its late ones to another.

    The latest occurrence so far is stored with every batch, so a replayed batch is split as before.
    Incidents without a time are timely: they take back what an earlier revision said.
    """
    spark, marks = batch.sparkSession, f"{folder}/marks"
    seen = keyed_table.read_batches(spark, marks, "latest timestamp_ntz").where(F.col(keyed_table.BATCH) < batch_id)
    latest = seen.agg(F.max("latest").cast("string")).first()[0]
    limit = F.timestamp_add("DAY", F.lit(-late_days), F.lit(latest).cast("timestamp_ntz"))
    occurred = parse_us_timestamp("date")
    late = F.coalesce(occurred < limit, F.lit(False))
    append_current(batch.where(~late), f"{folder}/timely", batch_id)
    append_current(batch.where(late), f"{folder}/late", batch_id)
    keyed_table.write_batch(batch.agg(F.max(occurred).alias("latest")), marks, batch_id)


def start_bursts(spark: SparkSession, source: DataFrame, folder: str, late_days: int = LATE_DAYS, **trigger):
    """Keep the tables of timely and late incidents that bursts are read from."""
    return common.start(source, lambda batch, i: append_by_lateness(batch, folder, i, late_days),
                        f"{folder}/checkpoint", output_mode="append", **trigger)


def read_late_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_table.read_batches(spark, f"{folder}/late", CURRENT_SCHEMA)


def read_running_bursts(spark: SparkSession, folder: str, **rule) -> DataFrame:
    """Bursts among timely incidents, for use while records arrive; ``rule`` as in ``find_bursts``."""
    return find_bursts(newest_update(keyed_table.read_batches(spark, f"{folder}/timely", CURRENT_SCHEMA)), **rule)


def read_final_bursts(spark: SparkSession, folder: str, **rule) -> DataFrame:
    """Bursts among all incidents: a late one can lengthen a burst or join two."""
    timely = keyed_table.read_batches(spark, f"{folder}/timely", CURRENT_SCHEMA)
    return find_bursts(newest_update(timely.unionByName(read_late_incidents(spark, folder))), **rule)


# ----- jobs -----------------------------------------------------------------------------


def _run(spark, data_dir, name, starter, reader):
    folder = common.stream_folder(spark, name)
    common.run_until_caught_up(starter(spark, common.table_stream(spark, data_dir, "incidents"), folder))
    return reader(spark, folder)


def incident_stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "incident-revisions", start_latest_revision, read_latest_revision)


def incident_stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "incident-months", start_current_incidents, read_monthly_counts)


def incident_stream_weekly_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "incident-weeks", start_current_incidents, read_weekly_area_counts)


def incident_stream_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where incidents follow each other quickly, late records included."""
    return _run(spark, data_dir, "incident-bursts", start_bursts, read_final_bursts)


INCIDENT_STREAM_MONTHLY_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL})
SELECT CAST(year(occurred) AS INTEGER) AS year, CAST(month(occurred) AS INTEGER) AS month,
       count(*) AS incidents
FROM cur WHERE occurred IS NOT NULL GROUP BY 1, 2
"""
