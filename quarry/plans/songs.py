"""Song catalogue lines: quote-aware CSV fields by position and the longest song per artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_global
from quarry.sources.tables import read_table

# One CSV field: a double-quoted run (quotes inside doubled) or a run of non-commas.
# It follows a comma, so a line is matched with one put before it.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def unquote(field):
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"$', 1)
    return F.when(field.startswith('"') & field.rlike(r'^"(?:[^"]++|"")*+"$'),
                  F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_songs(lines: DataFrame, artist_pos: int = 2, duration_pos: int = 3) -> DataFrame:
    """line_id, artist (field 2) and duration (field 3, null unless a decimal number).

    Lines with fewer than four fields are skipped.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(CSV_FIELD), 1)
    staged = lines.select("line_id", fields.alias("_f")).where(F.size("_f") > duration_pos)
    raw_duration = unquote(F.col("_f")[duration_pos])
    duration = F.when(raw_duration.rlike(DECIMAL), raw_duration.try_cast("double"))
    return staged.select("line_id", unquote(F.col("_f")[artist_pos]).alias("artist"),
                         duration.alias("duration"))


def longest_by_artist(songs: DataFrame) -> DataFrame:
    """Maximum duration per exact artist name, ranked by artist in byte order."""
    best = (songs.where(F.col("duration").isNotNull())
            .groupBy("artist").agg(F.max("duration").alias("max_duration")))
    return rank_global(best, [F.col("artist")])


def song_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_songs(read_table(spark, data_dir, "song_lines"))


def longest_song_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_by_artist(parse_songs(read_table(spark, data_dir, "song_lines")))


SONG_PARSE_SQL = r"""
WITH t AS (SELECT line_id, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM song_lines),
u AS (SELECT line_id,
             CASE WHEN regexp_full_match(f[3], '"(?:[^"]|"")*"') THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END AS artist,
             CASE WHEN regexp_full_match(f[4], '"(?:[^"]|"")*"') THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END AS d
      FROM t WHERE len(f) >= 4)
SELECT line_id, artist,
       CASE WHEN regexp_full_match(d, '[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?') THEN TRY_CAST(d AS DOUBLE) END AS duration
FROM u
"""

LONGEST_SONG_BY_ARTIST_SQL = f"""
SELECT artist, max(duration) AS max_duration, row_number() OVER (ORDER BY artist) AS rank
FROM ({SONG_PARSE_SQL}) WHERE duration IS NOT NULL GROUP BY artist
"""
