"""Regex-based secret scanning, prefiltered with a trigram index.

A rule's pattern runs only on the documents whose postings satisfy the rule's trigram query.
Rules without a required trigram, such as a run of hex digits, scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import document_key, null_to_empty
from tillhouse.llm.skew import split_by_bloom_filter
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_trigram_index,
    build_trigram_query,
)
from tillhouse.operators.joins import look_up
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    A match is reported if its capture ``group`` has at least ``min_length`` characters. The
    pattern must behave the same in Python and Java, and must not match an empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def __post_init__(self) -> None:
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"The pattern of {self.kind} matches an empty string")


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret with ``key`` (see ``document_key``), ``kind``, ``start``, ``end``.

    Spans cover the whole match, as zero-based code point offsets with an exclusive end. Matches
    are leftmost and do not overlap within a kind, but may overlap across kinds. ``index`` is a
    precomputed ``build_trigram_index`` result for the same documents; if omitted, postings are
    built on the fly for the rules' trigrams.

    Null texts, empty texts and empty input produce no rows. Secrets in duplicate rows are reported
    once, and long texts are never truncated. IDs may be null or shared by different texts. Other
    columns are ignored.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    texts = docs.select("doc_id", null_to_empty().alias("text"))

    scan_predicates = {
        r.kind: col("text").rlike(r.pattern)
        for r in rules
        if r.kind not in indexed_queries
    }
    candidates = texts.withColumn("kind", explode(_matching_kinds(scan_predicates)))
    if indexed_queries:
        candidates = candidates.unionByName(
            _find_candidates(texts, indexed_queries, index)
        )
    return _verify(candidates, rules)


def _matching_kinds(predicates: Mapping[str, Column]) -> Column:
    kinds = array(*(when(predicate, kind) for kind, predicate in predicates.items()))
    return array_compact(kinds.cast("array<string>"))


def _find_candidates(
    texts: DataFrame, queries: Mapping[str, Query], index: DataFrame | None
) -> DataFrame:
    """Intersect the postings and pair each text with the kinds whose trigram query it satisfies."""
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    if index is None:
        index = build_trigram_index(texts, query_trigrams)
    join_key = struct("doc_id").alias("holder")
    postings = index.where(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy(join_key).agg(
        collect_set("trigram").alias("present")
    )
    kinds = _matching_kinds(
        {kind: query.holds(col("present")) for kind, query in queries.items()}
    )
    index_hits = materialize(
        doc_trigrams.select("holder", explode(kinds).alias("kind"))
    )
    prefiltered, _ = split_by_bloom_filter(
        texts.select("*", join_key), index_hits.select("holder")
    )
    return look_up(prefiltered, index_hits).drop("holder")


def _verify(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run the patterns on the candidates and return the match spans.

    Spark does not expose match offsets, so they are computed as a running sum of lengths.
    """
    deltas = coalesce(
        *(
            when(col("kind") == rule.kind, _delta_encoded_matches(rule))
            for rule in rules
        )
    )
    matches = candidates.select(document_key(), "kind", deltas.alias("steps"))
    matches = matches.select("key", "kind", inline_outer("steps")).dropna(
        subset="length"
    )
    match_window = Window.partitionBy("key", "kind").orderBy("match_no")
    with_offsets = matches.distinct().withColumn(
        "end", F.sum("advance").over(match_window)
    )
    start = (col("end") - col("length")).alias("start")
    return with_offsets.where("counts").select("key", "kind", start, "end")


def _delta_encoded_matches(rule: SecretRule) -> Column:
    """Return each match's index, end offset delta, length and whether it meets ``min_length``."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def encode_match(part: Column, match_index: Column) -> Column:
        return struct(
            match_index.alias("match_no"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    return transform(parts, encode_match)
