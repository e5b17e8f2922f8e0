"""N-gram count lines: typed records and per-year substring statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators.columns import with_columns_once
from quarry.sources.tables import read_table

# Substrings whose yearly book volumes are summarised.
SUBSTRINGS = ("nu", "chi", "haw")
PLAIN_INTEGER = r"^[0-9]+$"


def parse_ngrams(lines: DataFrame) -> DataFrame:
    """Unigram (4 fields) and bigram (5 fields) records; other lines are skipped.

    Fields are split on runs of Unicode white space; the last three must be plain
    base-10 integers. Words are lower-cased (the line is lower-cased before splitting,
    which leaves the digits alone).
    """
    tokens = with_columns_once(lines.select("line_id", "line"),
                               {"_f": whitespace_tokens(F.lower("line"))}).drop("line")
    f = F.col("_f")
    n = F.size(f)

    def field(back: int):
        return F.get(f, n - back)

    ok = (n.isin(4, 5) & field(3).rlike(PLAIN_INTEGER) & field(2).rlike(PLAIN_INTEGER)
          & field(1).rlike(PLAIN_INTEGER))
    typed = tokens.where(ok).select(
        "line_id", F.slice(f, 1, n - 3).alias("words"),
        field(3).try_cast("int").alias("year"), field(2).try_cast("long").alias("occurrences"),
        field(1).try_cast("long").alias("volumes"))
    return typed.where(F.col("year").isNotNull() & F.col("occurrences").isNotNull()
                       & F.col("volumes").isNotNull())


def substring_hits(records: DataFrame, substrings: tuple[str, ...] = SUBSTRINGS) -> DataFrame:
    """One row per record and contained substring: hits (matching words) times volumes.

    Records hold one or two words, so the hits are summed over those two positions.
    """
    exploded = records.select("line_id", "year", "volumes", "words",
                              F.explode(F.array(*[F.lit(s) for s in substrings])).alias("substring"))
    hits = sum(F.coalesce((F.instr(F.get("words", i), F.col("substring")) > 0).cast("int"), F.lit(0))
               for i in range(2))
    return (exploded.withColumn("hits", hits).where(F.col("hits") > 0)
            .select("line_id", "year", "substring", "hits",
                    (F.col("hits") * F.col("volumes")).alias("value")))


def substring_average(hits: DataFrame) -> DataFrame:
    """total / matching records per year and substring."""
    return (hits.groupBy("year", "substring")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("value").alias("total"))
            .withColumn("average", F.col("total") / F.col("records")))


def substring_average_by_words(hits: DataFrame) -> DataFrame:
    """total / matching words per year and substring."""
    return (hits.groupBy("year", "substring")
            .agg(F.sum("hits").cast("long").alias("words"), F.sum("value").alias("total"))
            .withColumn("average", F.col("total") / F.col("words")))


#: Chi-squared value with one degree of freedom at a significance of 0.05.
SIGNIFICANT = 3.841


def pair_association(records: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """Word pairs that occur more often than their words' frequencies explain, by log-likelihood ratio.

    ``word1, word2, occurrences, expected, score``, for scores of at least ``least``. All years count
    together; only the totals of pairs and words meet, never two pairs.
    """
    pairs = (records.where((F.size("words") == 2) & (F.col("occurrences") > 0))
             .groupBy(F.get("words", F.lit(0)).alias("word1"), F.get("words", F.lit(1)).alias("word2"))
             .agg(F.sum("occurrences").alias("occurrences")))
    of_word = lambda word: pairs.groupBy(word).agg(F.sum("occurrences").alias(f"of_{word}"))
    totals = (pairs.join(of_word("word1"), "word1").join(of_word("word2"), "word2")
              .withColumn("n", pairs.select(F.sum("occurrences")).scalar()))
    both, first, second, n = (F.col(c) for c in ("occurrences", "of_word1", "of_word2", "n"))
    expected = first.cast("double") * second / n
    # The four counts differ from what is expected by the same amount, so large counts lose no digits.
    more = both - F.col("expected")

    def share(count, row, column, difference):
        return F.when(count > 0, count * F.log1p(difference / (row.cast("double") * column / n))).otherwise(0.0)

    score = 2 * (share(both, first, second, more) + share(first - both, first, n - second, -more)
                 + share(second - both, n - first, second, -more)
                 + share(n - first - second + both, n - first, n - second, more))
    return (totals.withColumn("expected", expected).where(both > F.col("expected"))
            .select("word1", "word2", "occurrences", "expected", score.alias("score")).where(F.col("score") >= least))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ngrams(read_table(spark, data_dir, "ngram_lines"))


def ngram_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir)


def ngram_substring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return substring_hits(_records(spark, data_dir)).drop("hits")


def ngram_substring_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return substring_average(substring_hits(_records(spark, data_dir)))


def ngram_substring_average_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return substring_average_by_words(substring_hits(_records(spark, data_dir)))


def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of the corpus: pairs of words that stand together more often than chance allows."""
    return pair_association(_records(spark, data_dir))


_WS = r"\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}"

PARSED_NGRAMS_SQL = f"""
WITH t AS (SELECT line_id, regexp_extract_all(line, '[^{_WS}]+') AS f FROM ngram_lines),
k AS (SELECT line_id, f, len(f) AS n FROM t WHERE len(f) IN (4, 5)
      AND regexp_full_match(f[len(f) - 2], '[0-9]+') AND regexp_full_match(f[len(f) - 1], '[0-9]+')
      AND regexp_full_match(f[len(f)], '[0-9]+'))
SELECT line_id, list_transform(f[1:n - 3], lambda w: lower(w)) AS words,
       TRY_CAST(f[n - 2] AS INTEGER) AS year, TRY_CAST(f[n - 1] AS BIGINT) AS occurrences,
       TRY_CAST(f[n] AS BIGINT) AS volumes
FROM k
"""

NGRAM_PARSE_SQL = f"SELECT * FROM ({PARSED_NGRAMS_SQL}) WHERE year IS NOT NULL AND occurrences IS NOT NULL AND volumes IS NOT NULL"

_HITS_SQL = f"""
SELECT line_id, year, s AS substring, len(list_filter(words, lambda w: strpos(w, s) > 0)) AS hits,
       len(list_filter(words, lambda w: strpos(w, s) > 0)) * volumes AS value
FROM ({NGRAM_PARSE_SQL}), (SELECT unnest(['nu', 'chi', 'haw']) AS s)
WHERE len(list_filter(words, lambda w: strpos(w, s) > 0)) > 0
"""

NGRAM_SUBSTRING_HITS_SQL = f"SELECT line_id, year, substring, value FROM ({_HITS_SQL})"
NGRAM_SUBSTRING_AVERAGE_SQL = f"""
SELECT year, substring, count(*) AS records, CAST(sum(value) AS BIGINT) AS total,
       sum(value) / count(*) AS average FROM ({_HITS_SQL}) GROUP BY 1, 2
"""
NGRAM_SUBSTRING_AVERAGE_BY_WORDS_SQL = f"""
SELECT year, substring, CAST(sum(hits) AS BIGINT) AS words, CAST(sum(value) AS BIGINT) AS total,
       sum(value) / sum(hits) AS average FROM ({_HITS_SQL}) GROUP BY 1, 2
"""

WORD_PAIR_ASSOCIATION_SQL = f"""
WITH p AS (SELECT words[1] AS word1, words[2] AS word2, sum(occurrences)::DOUBLE AS a FROM ({NGRAM_PARSE_SQL})
           WHERE len(words) = 2 AND occurrences > 0 GROUP BY 1, 2),
t AS (SELECT *, sum(a) OVER (PARTITION BY word1) AS r, sum(a) OVER (PARTITION BY word2) AS c, sum(a) OVER () AS n FROM p),
cell AS (SELECT word1, word2, a::BIGINT AS occurrences, r * c / n AS expected,
                unnest([{{'k': a, 'e': r * c / n}}, {{'k': r - a, 'e': r * (n - c) / n}}, {{'k': c - a, 'e': (n - r) * c / n}},
                        {{'k': n - r - c + a, 'e': (n - r) * (n - c) / n}}]) AS f FROM t)
SELECT word1, word2, occurrences, expected, 2 * sum(CASE WHEN f.k > 0 THEN f.k * ln(f.k / f.e) ELSE 0 END) AS score
FROM cell WHERE occurrences > expected GROUP BY ALL HAVING score >= {SIGNIFICANT}
"""
