import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    PYTHON_PLAN_OPERATORS,
    documents,
    edge_case_rows,
    stored_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_rows, get_query_plan, rows_of
from tillhouse.llm import secret_scan
from tillhouse.llm.queries import secret_spans
from tillhouse.llm.secret_scan import RULES, SecretRule, find_secrets
from tillhouse.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
SECRETS = [
    f'😀 Token = "{HEX}" and API_KEY:abcdefgh, apikey=short',
    "token=secret: abcdefghij PASSWD' :  'a+b/c_d.e=f-g",
    f"AKIA{'A1' * 6} AKIA{'B' * 11} akia{'C' * 16} {HEX[1:]} x{HEX}{HEX}",
    f"ghp_{'a' * 36} xoxb-1234567890-z sk_live_{'Z' * 16} AIza{'x' * 35}",
    "-----BEGIN RSA PRIVATE KEY-----\nnot a key\n",
    f"Bearer eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9} db://me:madeup@host",
    "password=notarealone " * 3_000,
]


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    counts = (
        sum(rule_index == base_index for _, rule_index, _ in spans)
        for base_index in range(3)
    )
    base_spans = ",".join(span for _, rule_index, span in spans if rule_index < 3)
    all_spans = ",".join(span for *_, span in spans)
    return doc_id, *counts, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans


def satisfies_query(query, text: str) -> bool:
    term_matches = (
        t in text.lower() if isinstance(t, str) else satisfies_query(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_secret_spans_matches_full_scan_without_python_operators(spark, medium_dir):
    result = secret_spans(spark, medium_dir)
    assert not [
        operator
        for operator in PYTHON_PLAN_OPERATORS
        if operator in get_query_plan(result)
    ]
    assert rows_of(result) == sort_rows(
        expected_row(*row[:2]) for row in stored_rows(medium_dir)
    )


def test_edge_case_rows_match_full_scan(at_scale, in_dir):
    rows = edge_case_rows() + [
        (doc_id, text, "a") for text in SECRETS for doc_id in (6, 6, None)
    ]
    result = secret_spans(at_scale, write_documents(in_dir, rows))
    assert rows_of(result) == sort_rows(expected_row(*row[:2]) for row in rows)


def test_empty_input_returns_no_secrets(spark, in_dir):
    assert rows_of(secret_spans(spark, write_documents(in_dir, []))) == []


def test_spans_use_code_point_offsets_with_and_without_prebuilt_index(spark):
    docs = with_conflicting_columns(documents(spark, enumerate(SECRETS[:2])))
    for index in (None, build_trigram_index(docs)):
        secrets_df = find_secrets(docs, index=index)
        assert rows_of(secrets_df.select("key.doc_id", "kind", "start", "end")) == [
            (0, "assign", 2, 43),
            (0, "assign", 49, 65),
            (0, "hex", 11, 43),
            (1, "assign", 25, 50),
        ]


def test_only_candidates_are_verified(spark, monkeypatch):
    monkeypatch.setattr(
        secret_scan, "_verify", lambda df, _: df.select("doc_id", "kind")
    )
    docs = documents(spark, enumerate(["taking", "taking a kia", "a token", HEX]))
    assert rows_of(find_secrets(docs)) == [(1, "access"), (2, "assign"), (3, "hex")]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "ab", "abc|d", "(abc)?x", "(abc)*", "[^a]bc"]
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_handles_alternation_and_concatenation():
    query = build_trigram_query(r"(Abcd|xy[12])\d+end")
    assert query.trigrams == {"abc", "bcd", "xy1", "xy2", "end"}
    texts = ["bcd abc end", "xy2 end", "abc end", "abcd"]
    assert [satisfies_query(query, text) for text in texts] == [
        True,
        True,
        False,
        False,
    ]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda children: st.one_of(
        st.builds("{}{}".format, children, children),
        st.builds("({}|{})".format, children, children),
        st.builds(
            "({}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{5}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data(), PATTERNS | st.sampled_from([rule.pattern for rule in RULES]))
def test_trigram_query_has_no_false_negatives(data, pattern):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert satisfies_query(build_trigram_query(pattern), match)


def test_rejects_rule_that_matches_empty_string():
    with pytest.raises(ValueError, match="empty string"):
        SecretRule("any", "a*")
