"""Written outputs read back: delimited results, ordered files and text reports."""

from __future__ import annotations

import glob

import pytest

from quarry.plans import incident_stats, incidents, mail, ngrams, outputs, songs
from quarry.sources.sinks import write_delimited, write_text_lines


def _lines(path: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_top_block_prefixes_csv(spark, sf001, scratch):
    outputs.write_top_block_prefixes(spark, sf001, f"{scratch}/out")
    want = [f"{r['rank']},{r.prefix},{r.incidents}"
            for r in incidents.top_block_prefixes_job(spark, sf001).orderBy("rank").collect()]
    assert _lines(f"{scratch}/out") == want


def test_correlation_csv_in_rank_order(spark, sf001, scratch):
    outputs.write_area_count_correlation(spark, sf001, f"{scratch}/out")
    ranks = [int(line.split(",")[-1]) for line in _lines(f"{scratch}/out")]
    assert ranks == list(range(1, len(ranks) + 1))
    assert len(ranks) == incident_stats.area_count_correlation(spark, sf001).count()


def test_word_count_tab_lines(spark, sf0001, scratch):
    outputs.write_word_count(spark, sf0001, f"{scratch}/out")
    got = {}
    for line in _lines(f"{scratch}/out"):
        word, n = line.rsplit("\t", 1)
        got[word] = int(n)
    want = {r.word: r["count"] for r in mail.word_count_job(spark, sf0001).collect()}
    assert len(got) == len(want) and sum(got.values()) == sum(want.values())


def test_ngram_average_lines(spark, sf001, scratch):
    outputs.write_ngram_substring_average(spark, sf001, f"{scratch}/out")
    assert len(_lines(f"{scratch}/out")) == ngrams.ngram_substring_average(spark, sf001).count()


def test_longest_song_ordered_file(spark, sf001, scratch):
    outputs.write_longest_song_by_artist(spark, sf001, f"{scratch}/out")
    artists = [line.split("\t")[0] for line in _lines(f"{scratch}/out")]
    assert artists == sorted(artists, key=lambda a: a.encode("utf-8"))
    assert len(artists) == songs.longest_song_by_artist(spark, sf001).count()


def test_cell_export_in_order_across_files(spark, sf0001, scratch):
    outputs.write_cell_export(spark, sf0001, f"{scratch}/out")
    ranks = [int(line.rsplit("\t", 1)[1]) for line in _lines(f"{scratch}/out") if "\t" in line
             and line.rsplit("\t", 1)[1].isdigit()]
    assert ranks == sorted(ranks) and ranks[0] == 1


def test_stored_messages_by_sender_and_month(spark, sf0001, scratch):
    mail.run_ingest(spark, sf0001, scratch)
    sender, month = mail.DEFAULT_SENDER, "2001-05"
    everything = mail.mail_ingest(spark, sf0001).collect()
    for by in ({}, {"sender": sender}, {"month": month}, {"sender": sender, "month": month}):
        got = {r.row_key for r in mail.stored_messages(spark, f"{scratch}/messages", **by).collect()}
        assert got == {r.row_key for r in everything if all(r[k] == v for k, v in by.items())}


def test_cell_order_is_byte_order(spark):
    msgs = spark.createDataFrame([("box/2.", "a", "s", "2002-01", "x"), ("box/10.", "a", "s", "2002-01", "y"),
                                  ("box/1.", None, "s", "2002-01", "z")],
                                 "row_key string, recipients string, sender string, month string, body string")
    cells = mail.export_cells(msgs).orderBy("rank").collect()
    assert [c.row_key for c in cells][:3] == ["box/1.", "box/1.", "box/1."]
    assert [(c.row_key, c.column) for c in cells][3:5] == [("box/10.", "body"), ("box/10.", "date")]
    assert [c["rank"] for c in cells] == list(range(1, 12))


def test_reports(spark, sf001, scratch):
    outputs.write_arrest_cluster_report(spark, sf001, f"{scratch}/clusters")
    lines = _lines(f"{scratch}/clusters")
    assert sum(1 for line in lines if line.startswith("cluster ")) == 5
    assert lines[0].startswith("cluster 0 ")
    assert any(line.startswith("category ") for line in lines)
    outputs.write_fairness_report(spark, sf001, f"{scratch}/fair")
    assert all(line.split()[0] in ("high", "low") for line in _lines(f"{scratch}/fair"))


def test_backtest_report(spark, scratch):
    import os
    sf01 = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    outputs.write_backtest_report(spark, sf01, f"{scratch}/bt")
    lines = _lines(f"{scratch}/bt")
    assert lines[-1].startswith("max ") and all(line.startswith("fold ") for line in lines[:-1])


@pytest.mark.parametrize("sep", ["\t", ",", ", "])
def test_delimited_round_trip(spark, scratch, sep):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "n int, s string")
    write_delimited(df, f"{scratch}/d", sep=sep, header=True)
    back = spark.read.option("sep", sep).option("header", True).schema("n int, s string").csv(f"{scratch}/d")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a b"), (2, "c")]


def test_values_keep_their_spaces(spark, scratch):
    df = spark.createDataFrame([(" x ", 1)], "s string, n int")
    write_delimited(df, f"{scratch}/w", sep="\t")
    assert _lines(f"{scratch}/w") == [" x \t1"]


def test_text_append_adds_a_part(spark, scratch):
    df = spark.createDataFrame([("x",)], "line string")
    write_text_lines(df, f"{scratch}/t")
    write_text_lines(df, f"{scratch}/t", mode="append")
    assert _lines(f"{scratch}/t") == ["x", "x"]


def test_command_line_writes_parquet(spark, sf0001, scratch):
    from quarry import cli
    cli.main(["yearly_counts_by_area", sf0001, f"{scratch}/cli"])
    back = spark.read.parquet(f"{scratch}/cli")
    assert back.count() == incidents.yearly_counts_by_area(spark, sf0001).count()


def test_weekly_forecast_report(spark, sf001, scratch):
    outputs.write_weekly_forecast_report(spark, sf001, f"{scratch}/fc")
    lines = _lines(f"{scratch}/fc")
    assert [line.split()[0] for line in lines] == ["test", "MAE", "R2"]


def test_command_line_ingest_writes_table_and_rejects(spark, odd, scratch):
    from quarry import cli
    cli.main(["mail_ingest", odd, f"{scratch}/mail"])
    assert spark.read.parquet(f"{scratch}/mail/messages").count() == mail.mail_ingest(spark, odd).count()
    assert spark.read.parquet(f"{scratch}/mail/rejects").count() == mail.mail_rejects(spark, odd).count()
