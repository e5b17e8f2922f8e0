"""Secret scan with a trigram inverted index.

From each rule's pattern follow trigrams that every match must contain: a Boolean query. Posting
lists for those trigrams are intersected, and only documents that satisfy a rule's query are
searched for it. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import sized, written
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` is valid for both Java and Python. Matches are found from the left without
    overlap; then those whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Published formats of credentials; the first three are the base rules.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z ]* )?PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
#: Alternative spellings followed through one pattern.
MAX_SPELLINGS = 64


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match contains at least one string of each set."""
    found: list[set[str]] = []

    def spelled(items) -> set[str] | None:
        """All texts that the items can match, if they are few."""
        texts = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = spelled(value[3])
            elif kind is op.BRANCH:
                options = [spelled(v) for v in value[1]]
                more = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                more = spelled(value[2])
                more = None if more is None else more | {""}
            else:
                more = None
            if more is None or len(texts) * len(more) > MAX_SPELLINGS:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    run = {""}
    for item in [*_parser.parse(pattern), (None, None)]:
        more = None if item[0] is None else spelled([item])
        if more is not None and "" not in more and len(run) * len(more) <= MAX_SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        if min(map(len, run)) >= 3:
            found.append(run)
        run = {""} if more is None or "" in more else more
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a document that matches holds all trigrams of at least one set.

    Empty if the pattern has no mandatory trigram.
    """
    strings = mandatory_strings(pattern)
    cut = lambda s: {s[i:i + 3] for i in range(len(s) - 2)}
    options = {frozenset().union(*map(cut, choice)) for choice in product(*strings)} if strings else set()
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index: one (trigram, doc_id) row per document whose lower-case text holds it."""
    lower = docs.select("doc_id", F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, rules``: the kinds whose trigram query the document satisfies."""
    terms = [(kind, n, t, len(option)) for kind, options in queries.items()
             for n, option in enumerate(options) for t in option]
    table = docs.sparkSession.createDataFrame(terms, "kind string, option int, trigram string, needed int")
    index = postings(docs, sorted({t[2] for t in terms}))
    met = (index.distinct().join(F.broadcast(table), "trigram").groupBy("doc_id", "kind", "option", "needed")
           .count().where("count = needed"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("rules"))


def matches(text: Column, rule: Rule) -> Column:
    """Array of (start, end, kind) in code points, end exclusive.

    Each find starts where the last one ended and takes the gap before the match with it, so
    that the lengths add up to positions.
    """
    pattern = F.lit(rf"\G(?s:(.*?))({rule.pattern})")
    whole, gaps = (F.regexp_extract_all(text, pattern, F.lit(k)) for k in (0, 1))
    checked = F.regexp_extract_all(text, pattern, F.lit(2 + rule.group))
    parts = F.zip_with(F.arrays_zip(whole.alias("whole"), gaps.alias("gap")), checked, lambda p, c: F.struct(
        F.length(p["whole"]).alias("step"), F.length(p["gap"]).alias("gap"), F.length(c).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,ok:boolean>>").alias("found"))
    spans = F.aggregate(parts, start, lambda s, p: F.struct(
        (s["at"] + p["step"]).alias("at"),
        F.concat(s["found"], F.array(F.struct(
            (s["at"] + p["gap"]).alias("start"), (s["at"] + p["step"]).alias("end"),
            (p["size"] >= rule.least).alias("ok")))).alias("found")), lambda s: s["found"])
    return F.transform(F.filter(spans, lambda s: s["ok"]),
                       lambda s: F.struct(s["start"], s["end"], F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id, spans``, an array of (start, place, kind, end) sorted by
    start, then by the rules' order; positions are code points, end exclusive.

    A null text counts as empty; documents without secrets have an empty array. Other columns
    are ignored. ``doc_id`` must be unique for the index; rows that repeat one are all searched
    for what any of them may hold.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    found = written(candidates(texts, {k: q for k, q in queries.items() if q}), "secret-candidates")
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    searched = texts.join(sized(found), "doc_id", "left")

    def spans(place: int, rule: Rule) -> Column:
        wanted = F.array_contains("rules", rule.kind) if queries[rule.kind] else F.col("text").rlike(rule.pattern)
        return F.transform(
            F.when(wanted, matches(F.col("text"), rule)).otherwise(nothing),
            lambda s: F.struct(s["start"], F.lit(place).alias("place"), s["kind"], s["end"]))

    every = F.concat(*[spans(place, rule) for place, rule in enumerate(rules)])
    return searched.select("doc_id", F.array_sort(every).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of the base spans, and all spans."""
    found = find_secrets(docs)

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read_table(spark, data_dir, "documents"))
