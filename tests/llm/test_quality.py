import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    PYTHON_PLAN_OPERATORS,
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
    words_in,
    write_documents,
)
from tests.support import assert_matches_sql, sort_rows, get_query_plan, rows_of
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.families import anchors_for_recall, find_near_duplicate_clusters
from tillhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.quality import (
    STATISTIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tillhouse.llm.queries import quality_verdicts
from tillhouse.sources.readers import literal_rows

BOILERPLATE = random_text(99, 60)


def make_shared_footer_docs() -> list[tuple]:
    """Return pages that share variants of a footer on one host, plus a page on another host that quotes it."""
    footers = ("Page {} of our  SITE", "\tpage {} of our site ")
    texts = (
        f"{random_text(n)}\n\n{footers[n % 2].format(n)}\n{BOILERPLATE}"
        for n in range(11)
    )
    pages = [(n, text, "a") for n, text in enumerate(texts)]
    return [
        *pages,
        (20, f"hello\n{BOILERPLATE}", "a"),
        (21, f"hello\n{BOILERPLATE}", "b"),
    ]


def make_near_duplicate(seed: int, num_edits: int) -> str:
    """Return a fixed synthetic text (10 lines of 20 words) with `num_edits` words replaced."""
    words = random_text(10**6, 200).split()
    for position, word in zip(
        Random(seed).sample(range(200), num_edits), random_text(seed, num_edits).split()
    ):
        words[position] = word
    return "\n".join(" ".join(words[start : start + 20]) for start in range(0, 200, 20))


def family(size: int, num_edits: int) -> list[str]:
    """Return an original text and its near-duplicates. Four edits keep similarity just above the threshold."""
    return [make_near_duplicate(n, num_edits if n else 0) for n in range(size)]


def brute_force_similar_pairs(texts: list[str]) -> list[tuple[str, str]]:
    words_by_text = {text: words_in(text) for text in texts}
    shingles = {
        t: {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))}
        for t, w in words_by_text.items()
    }
    pairs = combinations(shingles.items(), 2)
    return [
        (left, right)
        for (left, a), (right, b) in pairs
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, kept) for each row, clustering near-duplicates by all-pairs comparison."""

    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(words_in(line.lower())))

    clusters_by_host = defaultdict(dict)
    clusters_by_line = defaultdict(set)
    for _, text, host in rows:
        clusters_by_host[host][text or ""] = frozenset([text or ""])
    for host, clusters in clusters_by_host.items():
        for left, right in brute_force_similar_pairs(list(clusters)):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
        for text, members in clusters.items():
            for line in filter(words_in, text.split("\n")):
                clusters_by_line[host, normalize_line(line)].add(members)

    def passes_filters(text: str, host: str | None) -> bool:
        words = words_in(text)
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        frequent_lines = (
            line
            for line in text.split("\n")
            if len(clusters_by_line[host, normalize_line(line)]) > 10
        )
        removed_chars = sum(len(line) + 1 for line in frequent_lines)
        return (
            len(words) >= max(50, 2 * len(repeated))
            and 2 * removed_chars <= len(text) + 1
        )

    return sort_rows(
        (doc_id, passes_filters(text or "", host)) for doc_id, text, host in rows
    )


def make_templated_host_docs() -> list[tuple]:
    """Return 200 pages per host, naming each host after the percentage of template text in its pages."""
    rows = []
    for host, num_content_words in ((67, 120), (83, 50), (95, 12)):
        template = "\n".join(random_text(host + line / 10, 30) for line in range(8))
        ids = range(1_000_000 * host, 1_000_000 * host + 200)
        rows += [
            (n, f"{random_text(n, num_content_words)}\n{template}", str(host))
            for n in ids
        ]
    return rows


def test_verdicts_match_python_reference(spark, medium_dir, in_dir):
    rows = (
        stored_rows(medium_dir)
        + edge_case_rows()
        + make_shared_footer_docs()
        + make_templated_host_docs()
    )
    rows += [(-n, text, "a") for n, text in enumerate(family(40, 4))]
    verdicts = quality_verdicts(spark, write_documents(in_dir, rows))
    assert rows_of(verdicts.select("doc_id", "kept")) == reference_verdicts(rows)


def test_at_most_one_templated_page_remains_after_near_deduplication(spark, in_dir):
    filtered_df = filter_by_quality(
        read_corpus(spark, write_documents(in_dir, make_templated_host_docs()))
    )
    assert rows_of(drop_near_duplicates(filtered_df).select("source")) == [("95",)]


def test_clusters_recall_at_least_90_percent_of_similar_pairs(spark):
    # Cover near-duplicates without their original, similar pairs of templated pages, and a transitive chain.
    texts = [make_near_duplicate(n, 1 + n % 5) for n in range(150)]
    texts += [
        f"{random_text(n // 2, 40)} {n % 2}\n{random_text(7, 150)}" for n in range(200)
    ]
    texts += [" ".join(random_text(8, 999).split()[7 * n :][:100]) for n in range(60)]
    line_counts = Counter(line for text in texts for line in text.split("\n"))
    common_sizes = (
        sum(len(line) + 1 for line in text.split("\n") if line_counts[line] > 10)
        for text in texts
    )
    schema = "node bigint, text string, common_size bigint"
    df = literal_rows(spark, zip(range(len(texts)), texts, common_sizes), schema)
    clusters_df = find_near_duplicate_clusters(
        df.selectExpr("node", "0 AS host", "text"), df.drop("text")
    )
    cluster_ids = {
        texts[node]: cluster_id for node, cluster_id in clusters_df.collect()
    }
    same_cluster = [
        cluster_ids.get(a, a) == cluster_ids.get(b, b)
        for a, b in brute_force_similar_pairs(texts)
    ]
    assert len(same_cluster) > 500 and sum(same_cluster) >= 0.9 * len(same_cluster)


@pytest.mark.parametrize("recall", [0.6, 0.9, 0.99])
def test_anchor_count_meets_target_recall_at_similarity_threshold(recall):
    rng = Random(0)
    num_anchors = anchors_for_recall(SimilarityConfig(recall=recall))

    def get_anchors(hashes: list[float]) -> set:
        min_hashes = sorted(hashes)[: num_anchors + 1]
        return set(zip(min_hashes, min_hashes[1:]))

    unions = ([rng.random() for _ in range(100)] for _ in range(2_000))
    assert (
        sum(bool(get_anchors(union[:90]) & get_anchors(union[10:])) for union in unions)
        >= recall * 2_000
    )


def test_quality_verdicts_matches_sql_without_shuffling_text(at_scale, medium_dir):
    result = quality_verdicts(at_scale, medium_dir)
    plan = get_query_plan(result)
    assert not [operator for operator in PYTHON_PLAN_OPERATORS if operator in plan]
    assert not [
        section
        for section in plan.split("\n\n")
        if ") Exchange" in section and "text#" in section
    ]
    assert_matches_sql(result, quality_verdicts, medium_dir)


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows() + make_shared_footer_docs() + make_shared_footer_docs()[:1], []],
    ids=["odd", "empty"],
)
def test_edge_case_and_empty_inputs_match_sql(at_scale, in_dir, rows):
    data_dir = write_documents(in_dir, rows)
    assert_matches_sql(quality_verdicts(at_scale, data_dir), quality_verdicts, data_dir)


def test_statistics_match_hand_computed_values(spark):
    texts = ["a b c d\n \na b c d\n \n<é> x y", "a a a a", "a b a", None]
    evaluated_df = evaluate_quality(documents(spark, enumerate(texts)))
    assert rows_of(evaluated_df.select("doc_id", *STATISTIC_COLUMNS)) == [
        (0, 10, 14, 2, 1, 8),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_removes_frequent_lines_per_host_and_drops_depleted_documents(spark):
    docs = with_conflicting_columns(documents(spark, make_shared_footer_docs()))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (n, random_text(n) + "\n", "a") for n in range(11)
    ] + make_shared_footer_docs()[-1:]
    assert rows_of(filtered_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    assert (
        filter_by_quality(
            documents(spark, [(n, BOILERPLATE) for n in range(30)])
        ).count()
        == 30
    )


def test_line_is_removed_only_above_frequency_limit(spark):
    evaluated_df = evaluate_quality(
        documents(spark, make_shared_footer_docs()), QualityRules(max_line_documents=11)
    )
    assert rows_of(evaluated_df.where("doc_id = 0").select("n_removed_lines")) == [(1,)]


@pytest.mark.parametrize("host_size", [500, 50_000])
def test_removes_line_shared_by_50_unrelated_documents_regardless_of_host_size(
    spark, in_dir, host_size
):
    texts = [
        f"hello\n{BOILERPLATE}",
        *(f"{random_text(n)}\n{BOILERPLATE}" for n in range(49)),
    ]
    texts += [random_text(100 + n, 5) for n in range(host_size - 50)]
    data_dir = write_documents(in_dir, [(n, text, "a") for n, text in enumerate(texts)])
    modified_df = quality_verdicts(spark, data_dir).where("n_removed_lines > 0")
    assert rows_of(modified_df.select("doc_id", "depleted")) == [
        (n, n == 0) for n in range(50)
    ]


@pytest.mark.parametrize("size, edits", [(30, 1), (3_000, 4)])
def test_removes_only_host_boilerplate_from_near_duplicate_cluster(
    at_scale, in_dir, size, edits
):
    texts = [*family(size, edits), *(random_text(n) for n in range(10))]
    rows = [(n, f"{text}\nShare this page", "a") for n, text in enumerate(texts)]
    filtered_df = filter_by_quality(
        read_corpus(at_scale, write_documents(in_dir, rows))
    )
    assert rows_of(filtered_df.select("doc_id", "text")) == list(enumerate(texts))


def test_cluster_counts_once_toward_line_frequency_and_matches_sql(spark, in_dir):
    texts = [*family(200, 4), *(random_text(n) for n in range(9))]
    rows = [(n, f"{text}\nShare this page", None) for n, text in enumerate(texts)]
    data_dir = write_documents(in_dir, rows)
    result = quality_verdicts(spark, data_dir)
    assert result.where("n_removed_lines > 0").isEmpty()
    assert_matches_sql(result, quality_verdicts, data_dir)


def test_pages_with_two_thirds_boilerplate_are_not_clustered(spark):
    pages = [(n, f"{random_text(n, 30)}\n{BOILERPLATE}") for n in range(50)]
    assert evaluate_quality(documents(spark, pages)).where("depleted").count() == 50
