"""Finding passwords, keys and tokens in texts through a trigram index.

From each rule's pattern follow trigrams that any match must contain, as a Boolean
query. An inverted index of these trigrams gives the documents that can match; only
they are searched with the pattern. Rules without mandatory trigrams search every
text. All work on texts is done by Spark's built-in functions.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.llm.quality_rules import let
from inkshard.session import read_table


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have a least length
    (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """The trigrams, in lower case, that every match of ``pattern`` contains: for
    each clause, all trigrams of at least one option. Empty: nothing is certain."""
    from re import _constants as op
    from re import _parser

    clauses: list[list[set[str]]] = []

    def close(strings: set[str]) -> None:
        options = [{s[i:i + 3].lower() for i in range(len(s) - 2)} for s in strings]
        if options and all(options):
            clauses.append(options)

    def exact(items) -> set[str] | None:
        """All strings that a part of the pattern matches, if they are few."""
        found = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                step = {chr(value)}
            elif kind is op.SUBPATTERN:
                step = exact(value[3])
            elif kind is op.BRANCH:
                options = [exact(v) for v in value[1]]
                step = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                step = exact(value[2])
                step = step and step | {""}
            else:
                step = None
            if step is None or len(found) * len(step) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, step)}
        return found

    strings = {""}
    for item in _parser.parse(pattern):
        step = exact([item])
        if step is None or len(strings) * len(step) > MOST_STRINGS:
            close(strings)
            strings = {""}
        else:
            strings = {a + b for a, b in product(strings, step)}
    close(strings)
    return clauses


def candidates(spark: SparkSession, docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """The rules that each doc_id can match (doc_id, kinds), from the index."""
    wanted = [(r.kind, clause, option, trigram, len(trigrams), len(query))
              for r in rules for query in [trigram_query(r.pattern)] for clause, options in enumerate(query)
              for option, trigrams in enumerate(options) for trigram in sorted(trigrams)]
    queries = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, w)) for w in wanted)))).toDF(
        "kind", "clause", "option", "trigram", "trigrams", "clauses")
    indexed = F.array(*(F.lit(t) for t in sorted({w[3] for w in wanted})))
    held = let(F.lower("text"), lambda text: F.filter(indexed, lambda t: F.contains(text, t)))
    postings = docs.select("doc_id", F.explode(held).alias("trigram"))
    options = (postings.join(F.broadcast(queries), "trigram")
               .groupBy("doc_id", "kind", "clauses", "clause", "option", "trigrams")
               .agg(F.count_distinct("trigram").alias("n")).where("n = trigrams"))
    return (options.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, kind), in characters.
    Their places follow from the lengths of the matches and of the text between."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.lit([]).cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.gap)
        end = start + F.coalesce(F.length(part.hit), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(
            F.length(part.value) >= rule.least, F.concat(state.found, F.array(span))).otherwise(state.found).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s.found)
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(spark: SparkSession, docs: DataFrame,
                 rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with spans: every secret as (start, rank, end, kind), by start and
    then in the order of the rules.

    Places count characters; end is exclusive. Null and empty texts have no spans.
    Rows that share a doc_id, null included, are each searched on their own. An
    input column named spans gives way.
    """
    docs = docs.drop("spans")
    able = candidates(spark, docs, rules).withColumnRenamed("doc_id", "able_id")
    joined = docs.join(able, docs["doc_id"].eqNullSafe(able["able_id"]), "left")
    found = []
    for rank, rule in enumerate(rules):
        spans = matches(F.coalesce(docs["text"], F.lit("")), rule, rank)
        if trigram_query(rule.pattern):
            none = F.lit([]).cast("array<struct<start:int,rank:int,end:int,kind:string>>")
            spans = F.when(F.array_contains(able["kinds"], rule.kind), spans).otherwise(none)
        found.append(spans)
    return joined.select(*(docs[f"`{c}`"] for c in docs.columns), F.sort_array(F.concat(*found)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mark``."""

    def step(state: Column, span: Column) -> Column:
        fresh = (span.start > state.at) | (state.at == 0)
        between = F.substring(text, state.at + 1, span.start - state.at)
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(fresh, F.concat(state.out, between, F.lit(mark))).otherwise(state.out).alias("out"))

    rest = lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of the base kinds it holds, a digest of
    their places, and the places of all secrets."""
    found = find_secrets(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = of(*(r.kind for r in BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
