"""Mail archive: ingest raw messages into a keyed table and query it by sender and month.

Parsing runs as built-in column expressions: the header block is cut at the first blank
line, header values (with their folded continuation lines) are found by case-insensitive
regular expressions, and the Date is validated against the RFC 2822 shape plus a real
calendar day. The month is read from the header text itself, so it keeps the header's own
offset and is never shifted to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws, unfold_header, whitespace_tokens
from quarry.operators import keyed_table
from quarry.operators.dedup import latest_per_key
from quarry.operators.ranking import rank_global
from quarry.sources.file_tree import read_file_tree
from quarry.sources.sinks import stored, write_table
from quarry.sources.tables import read_table

# Month abbreviations of RFC 2822 dates in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# RFC 2822 date-time: optional day name, day, month name, year, hh:mm[:ss], zone, and an
# optional trailing comment such as "(PST)". Groups: 1 day, 2 month, 3 year, 4 hour, 5 minute,
# 6 second.
RFC2822_DATE = (
    r"(?i)^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s*,\s*)?(\d{1,2})\s+"
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\s+(\d{4})\s+"
    r"(\d{2}):(\d{2})(?::(\d{2}))?\s+"
    r"(?:[+-]\d{4}|UT|GMT|EST|EDT|CST|CDT|MST|MDT|PST|PDT|[A-IK-Za-ik-z])"
    r"(?:\s*\([^()]*\))?$"
)

REASONS = ["no_to", "no_from", "no_date", "bad_date", "multipart"]


def header_value(header: Column, name: str) -> Column:
    """Value of the first header ``name`` (case-insensitive) with its continuation lines;
    null when the header is absent. Only a newline ends a line (flag ``d``)."""
    pattern = rf"(?imd)^{name}:([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    return F.when(header.rlike(rf"(?imd)^{name}:"), F.regexp_extract(header, pattern, 1))


def parse_messages(files: DataFrame) -> DataFrame:
    """Every file parsed: row_key, modified, recipients, sender, month, body and ``reason``
    (null when the message is accepted, else the first failing check)."""
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    staged = files.select(F.col("path").alias("row_key"), "modified", text.alias("_text"))
    # A message that starts with a blank line has no headers.
    bare = F.col("_text").startswith("\n")
    staged = staged.withColumn("_cut", F.when(bare, 0).otherwise(F.locate("\n\n", F.col("_text"))))
    cut = F.col("_cut") > 0
    staged = staged.select(
        "row_key", "modified",
        F.when(cut, F.expr("substring(_text, 1, _cut - 1)")).when(bare, "").otherwise(F.col("_text")).alias("_header"),
        F.when(cut | bare, F.expr("substring(_text, _cut + 2)")).otherwise("").alias("body"))
    h = F.col("_header")
    to = header_value(h, "to")
    sender = header_value(h, "from")
    date = header_value(h, "date")
    ctype = header_value(h, "content-type")
    parsed = staged.select(
        "row_key", "modified", "body",
        F.trim(unfold_header(to)).alias("recipients"), to.isNotNull().alias("_has_to"),
        strip_ws(sender).alias("sender"), sender.isNotNull().alias("_has_from"),
        strip_ws(date).alias("_date"),
        F.coalesce(F.lower(strip_ws(ctype)).startswith("multipart/"), F.lit(False)).alias("_multi"))
    # One pass over the date cuts all its fields; seconds may be missing.
    fields = F.split(F.regexp_replace("_date", RFC2822_DATE, "$1 $2 $3 $4 $5 $6"), " ")
    dated = parsed.withColumn("_fields", F.when(F.col("_date").rlike(RFC2822_DATE), fields))
    day, mon_name, year, hour, minute, second = (F.col("_fields")[n] for n in range(6))
    mon = F.array_position(F.array(*map(F.lit, MONTHS)), F.initcap(mon_name)).cast("int")
    real_day = F.try_make_timestamp_ntz(years=year.cast("int"), months=mon, days=day.cast("int"), hours=F.lit(0),
                                        mins=F.lit(0), secs=F.lit(0)).isNotNull()
    # Two digits each, so texts compare like numbers.
    valid = real_day & (hour <= "23") & (minute <= "59") & (second <= "60")
    with_date = dated.withColumns({
        "_valid_date": F.coalesce(valid, F.lit(False)),
        "month": F.when(valid, F.concat_ws("-", year, F.lpad(mon.cast("string"), 2, "0"))),
    })
    reason = (F.when(~F.col("_has_to"), "no_to")
              .when(~F.col("_has_from"), "no_from")
              .when(F.col("_date").isNull(), "no_date")
              .when(~F.col("_valid_date"), "bad_date")
              .when(F.col("_multi"), "multipart"))
    return with_date.select("row_key", "modified", "recipients", "sender", "month", "body",
                            reason.alias("reason"))


def judged_latest(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The parsed latest write of every path.

    Parsing happens before the per-path window so that the checks are evaluated once per
    file: a filter on ``reason`` above the window cannot be pushed into the parsing
    expressions, which would re-run them for every reference. Bodies of messages that are not
    ``wanted`` are left out before the window, so they are never shuffled.
    """
    parsed = parse_messages(files)
    if wanted is not None:
        parsed = parsed.withColumn("body", F.when(wanted, F.col("body")))
    return latest_per_key(parsed, ["row_key"], [F.col("modified").desc()])


def message_table(files: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Accepted messages of the latest write of each path, or only the ``wanted`` ones."""
    accepted = F.col("reason").isNull()
    return (judged_latest(files, wanted).where(accepted if wanted is None else accepted & wanted)
            .select("row_key", "recipients", "sender", "month", "body"))


def rejects(files: DataFrame) -> DataFrame:
    """Paths whose latest write is rejected, with the first failing check."""
    return (judged_latest(files).where(F.col("reason").isNotNull())
            .select("row_key", "modified", "reason"))


RAW_MAIL = "path string, modified timestamp_ntz, content string"


def load_folder(spark: SparkSession, folder: str, table_path: str, batch_id: int) -> None:
    """Adds every file of a mail folder tree to the raw mail table.

    Loading a tree again under a higher id replaces its files by path; under the same id it
    changes nothing.
    """
    keyed_table.write_batch(read_file_tree(spark, folder), table_path, batch_id)


def read_raw_mail(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per path of the raw mail table: the last write of the file."""
    rows = keyed_table.read_batches(spark, table_path, RAW_MAIL)
    return keyed_table.newest(rows, ["path"], [F.col("modified").desc()]).select("path", "modified", "content")


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the message table partitioned by month and the rejects list.

    Rewriting from the latest write of every path makes ingesting again idempotent.
    """
    judged = judged_latest(read_table(spark, data_dir, "mail_files")).persist()
    accepted = (judged.where(F.col("reason").isNull())
                .select("row_key", "recipients", "sender", "month", "body"))
    # Few files per month folder, and several tasks for a month with much mail.
    write_table(accepted.hint("rebalance", "month"), f"{out_dir}/messages", partition_by=["month"])
    write_table(judged.where(F.col("reason").isNotNull()).select("row_key", "modified", "reason"),
                f"{out_dir}/rejects")
    judged.unpersist()


def by_sender(messages: DataFrame, sender: str) -> DataFrame:
    return messages.where(F.col("sender") == sender).select("row_key", "sender", "body")


def by_month(messages: DataFrame, month: str) -> DataFrame:
    return messages.where(F.col("month") == month).select("row_key", "month", "body")


def by_sender_month(messages: DataFrame, sender: str, month: str) -> DataFrame:
    return (messages.where((F.col("sender") == sender) & (F.col("month") == month))
            .select("row_key", "sender", "month", "body"))


def stored_messages(spark: SparkSession, table_path: str, sender: str | None = None,
                    month: str | None = None) -> DataFrame:
    """Messages of a table that ``run_ingest`` wrote, of one sender, one month or both.

    A month reads its own folder only.
    """
    found = spark.read.schema("row_key string, recipients string, sender string, body string, month string") \
        .parquet(table_path)
    if sender is not None:
        found = found.where(F.col("sender") == sender)
    if month is not None:
        found = found.where(F.col("month") == month)
    return found


# Cell names in byte order, and the message fields they hold.
CELLS = {"body": "body", "date": "month", "from": "sender", "to": "recipients"}


def export_cells(messages: DataFrame) -> DataFrame:
    """One (row_key, column, value) cell per non-null field, ranked in byte order.

    ``row_key`` must be unique. Ranks are found from the keys alone, so no body is sorted or
    kept for them.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("column"), F.col(field).alias("value"))
                       for name, field in CELLS.items()])
    cells = F.filter(fields, lambda cell: cell["value"].isNotNull())
    keys = messages.select(F.col("row_key").alias("_key"), F.explode(cells["column"]).alias("column"))
    first = (rank_global(keys, [F.col("_key"), F.col("column")])
             .groupBy("_key").agg(F.min("rank").alias("_first")))
    return (messages.join(first, F.col("row_key").eqNullSafe(F.col("_key")))
            .select("row_key", "_first", F.posexplode(cells).alias("_pos", "_cell"))
            .select("row_key", "_cell.column", "_cell.value", (F.col("_first") + F.col("_pos")).alias("rank")))


def monthly_volume_by_sender(messages: DataFrame) -> DataFrame:
    return messages.groupBy("sender", "month").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.length("body")).cast("long").alias("body_chars"))


def top_body_words(messages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent body tokens with their counts, ties by word."""
    tokens = messages.select(F.explode(whitespace_tokens("body")).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "word").limit(n)


def word_count(files: DataFrame) -> DataFrame:
    """Exact token counts over whole file contents (every stored row, headers included)."""
    return (files.select(F.explode(whitespace_tokens("content")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


# --------------------------------------------------------------------------------------
# Jobs

DEFAULT_SENDER = "k.oberlin@corp.example.com"
DEFAULT_MONTH = "2002-02"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_files")


def mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_table(_files(spark, data_dir))


def mail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_files(spark, data_dir))


def mail_by_sender(spark: SparkSession, data_dir: str, sender: str = DEFAULT_SENDER) -> DataFrame:
    return by_sender(message_table(_files(spark, data_dir), F.col("sender") == sender), sender)


def mail_by_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return by_month(message_table(_files(spark, data_dir), F.col("month") == month), month)


def mail_by_sender_month(spark: SparkSession, data_dir: str, sender: str = DEFAULT_SENDER,
                         month: str = DEFAULT_MONTH) -> DataFrame:
    wanted = (F.col("sender") == sender) & (F.col("month") == month)
    return by_sender_month(message_table(_files(spark, data_dir), wanted), sender, month)


def mail_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_cells(stored(message_table(_files(spark, data_dir)), "messages"))


def mail_monthly_volume_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume_by_sender(message_table(_files(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_body_words(message_table(_files(spark, data_dir)))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_files(spark, data_dir))


# --------------------------------------------------------------------------------------
# The same results as DuckDB SQL, over tables registered under their names (used by the tests).

# Python's str.split() white space as an RE2 class: ASCII controls, the information
# separators U+001C-U+001F, U+0085 and every Unicode space separator.
WS_CLASS = r"\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}"

_PARSED_SQL = f"""
WITH f AS (SELECT * FROM mail_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1),
t AS (SELECT path, modified, replace(content, chr(13) || chr(10), chr(10)) AS x FROM f),
s AS (SELECT path, modified,
             CASE WHEN strpos(x, chr(10) || chr(10)) > 0 THEN substr(x, 1, strpos(x, chr(10) || chr(10)) - 1) ELSE x END AS h,
             CASE WHEN strpos(x, chr(10) || chr(10)) > 0 THEN substr(x, strpos(x, chr(10) || chr(10)) + 2) ELSE '' END AS body
      FROM t),
v AS (SELECT path, modified, body,
             CASE WHEN regexp_matches(h, '(?im)^to:') THEN regexp_extract(h, '(?im)^to:([^\\n]*(?:\\n[ \\t][^\\n]*)*)', 1) END AS to_v,
             CASE WHEN regexp_matches(h, '(?im)^from:') THEN regexp_extract(h, '(?im)^from:([^\\n]*(?:\\n[ \\t][^\\n]*)*)', 1) END AS from_v,
             CASE WHEN regexp_matches(h, '(?im)^date:') THEN regexp_extract(h, '(?im)^date:([^\\n]*(?:\\n[ \\t][^\\n]*)*)', 1) END AS date_v,
             CASE WHEN regexp_matches(h, '(?im)^content-type:') THEN regexp_extract(h, '(?im)^content-type:([^\\n]*(?:\\n[ \\t][^\\n]*)*)', 1) END AS ct_v
      FROM s),
w AS (SELECT *, regexp_replace(date_v, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g') AS d FROM v),
m AS (SELECT *, regexp_extract(d, '{RFC2822_DATE}', ['dd', 'mon', 'yyyy', 'hh', 'mi', 'ss']) AS p FROM w),
n AS (SELECT *,
             regexp_full_match(coalesce(d, ''), '{RFC2822_DATE}')
             AND try_strptime(p.dd || ' ' || p.mon || ' ' || p.yyyy, '%d %b %Y') IS NOT NULL
             AND CAST(p.hh AS INTEGER) <= 23 AND CAST(p.mi AS INTEGER) <= 59
             AND coalesce(TRY_CAST(p.ss AS INTEGER), 0) <= 60 AS ok
      FROM m)
SELECT path AS row_key, modified, body,
       trim(regexp_replace(to_v, '[\\n\\t]', '', 'g'), ' ') AS recipients,
       regexp_replace(from_v, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g') AS sender,
       CASE WHEN ok THEN strftime(strptime(p.dd || ' ' || p.mon || ' ' || p.yyyy, '%d %b %Y'), '%Y-%m') END AS month,
       CASE WHEN to_v IS NULL THEN 'no_to' WHEN from_v IS NULL THEN 'no_from'
            WHEN date_v IS NULL THEN 'no_date' WHEN NOT ok THEN 'bad_date'
            WHEN starts_with(lower(regexp_replace(ct_v, '^[{WS_CLASS}]+', '', 'g')), 'multipart/') THEN 'multipart' END AS reason
FROM n
"""

MESSAGES_SQL = f"SELECT row_key, recipients, sender, month, body FROM ({_PARSED_SQL}) WHERE reason IS NULL"

MAIL_INGEST_SQL = MESSAGES_SQL
MAIL_REJECTS_SQL = f"SELECT row_key, modified, reason FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL"
MAIL_BY_SENDER_SQL = f"SELECT row_key, sender, body FROM ({MESSAGES_SQL}) WHERE sender = '{DEFAULT_SENDER}'"
MAIL_BY_MONTH_SQL = f"SELECT row_key, month, body FROM ({MESSAGES_SQL}) WHERE month = '{DEFAULT_MONTH}'"
MAIL_BY_SENDER_MONTH_SQL = (f"SELECT row_key, sender, month, body FROM ({MESSAGES_SQL}) "
                            f"WHERE sender = '{DEFAULT_SENDER}' AND month = '{DEFAULT_MONTH}'")
MAIL_MONTHLY_VOLUME_BY_SENDER_SQL = f"""
SELECT sender, month, count(*) AS messages, CAST(sum(length(body)) AS BIGINT) AS body_chars
FROM ({MESSAGES_SQL}) GROUP BY 1, 2
"""
MAIL_CELL_EXPORT_SQL = f"""
WITH c AS (
  SELECT row_key, 'to' AS "column", recipients AS value FROM ({MESSAGES_SQL})
  UNION ALL SELECT row_key, 'from', sender FROM ({MESSAGES_SQL})
  UNION ALL SELECT row_key, 'date', month FROM ({MESSAGES_SQL})
  UNION ALL SELECT row_key, 'body', body FROM ({MESSAGES_SQL}))
SELECT row_key, "column", value, row_number() OVER (ORDER BY row_key, "column") AS rank
FROM c WHERE value IS NOT NULL
"""
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(content, '[^{WS_CLASS}]+')) AS word FROM mail_files)
GROUP BY 1
"""
