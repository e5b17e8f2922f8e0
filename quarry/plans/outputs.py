"""Written outputs of the jobs: delimited results and text reports.

Each ``write_*`` function runs a job over ``data_dir`` and writes its result under
``out_path``, replacing what was there. Results of any size are written in parallel;
reports that must be one ordered file come from results bounded by their domain (top-k
lists, per-fold or per-cluster summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import arrest_clusters, forecast, incident_stats, incidents, mail, ngrams, songs, trades
from quarry.sources.sinks import write_delimited, write_ordered_report, write_text_lines


def _report(lines: DataFrame, path: str) -> None:
    """Write ``(pos, line)`` rows as one text file in ``pos`` order."""
    write_text_lines(lines.select("line", "pos"), path, order=["pos"])


def write_top_block_prefixes(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_ordered_report(incidents.top_block_prefixes_job(spark, data_dir), out_path, ["rank"])


def write_area_count_correlation(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Comma-separated pairs; one part file per range of ranks, in rank order."""
    ranked = incident_stats.area_count_correlation(spark, data_dir)
    write_delimited(ranked.repartitionByRange("rank").sortWithinPartitions("rank"), out_path, ",")


def write_area_period_change(spark: SparkSession, data_dir: str, out_path: str) -> None:
    write_delimited(incident_stats.area_period_change(spark, data_dir), out_path, ",")


def write_weekly_forecast_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Test MAE and R-squared of the weekly forest as a text report."""
    lines = forecast.forecast_report_lines(forecast.weekly_violent_forecast(spark, data_dir))
    write_text_lines(lines, out_path)


def write_fairness_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Mean absolute error per education group of the 100-tree forest, one line per group."""
    gap = forecast.fairness_error_gap(spark, data_dir)
    lines = gap.select(F.format_string("%s rows %d mae %s", "group", "rows",
                                       F.col("mae").cast("string")).alias("line"), "group")
    write_text_lines(lines, out_path, order=["group"])


def write_arrest_cluster_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Centres and sizes, five examples per cluster and all category counts in one file."""
    _report(arrest_clusters.report_lines(arrest_clusters.clustered_arrests(spark, data_dir)), out_path)


def write_backtest_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """One line per fold with its training and test months and MAPE, then the summary."""
    data = trades.backtest_input(trades.read_bars(spark, data_dir)).persist()
    per_fold = trades.backtest_mape(data).persist()
    _report(trades.backtest_report_lines(per_fold, trades.fold_months(data)), out_path)


def write_cell_export(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """The mail cells as tab-separated part files, in byte order of key and column."""
    cells = mail.mail_cell_export(spark, data_dir)
    write_delimited(cells.repartitionByRange("rank").sortWithinPartitions("rank"), out_path, "\t")


def write_word_count(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Tab-separated word and count lines, written in parallel."""
    write_delimited(mail.word_count_job(spark, data_dir), out_path, "\t")


def write_ngram_substring_average(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """One comma-separated line per year and substring."""
    write_delimited(ngrams.ngram_substring_average(spark, data_dir)
                    .select("year", "substring", "average", "records", "total"), out_path, ",")


def write_longest_song_by_artist(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Artist order across range-partitioned part files, each sorted.

    The columns are chosen before sorting: a projection above the sort would let the
    planned write drop it.
    """
    ranked = songs.longest_song_by_artist(spark, data_dir).select("artist", "max_duration")
    write_delimited(ranked.repartitionByRange("artist").sortWithinPartitions("artist"), out_path, "\t")


WRITERS = {
    "top_block_prefixes": write_top_block_prefixes,
    "area_count_correlation": write_area_count_correlation,
    "area_period_change": write_area_period_change,
    "weekly_violent_forecast": write_weekly_forecast_report,
    "fairness_error_gap": write_fairness_report,
    "arrest_time_clusters": write_arrest_cluster_report,
    "walk_forward_mape": write_backtest_report,
    "mail_cell_export": write_cell_export,
    "word_count": write_word_count,
    "ngram_substring_average": write_ngram_substring_average,
    "longest_song_by_artist": write_longest_song_by_artist,
}
