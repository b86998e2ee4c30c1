from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    random_text,
    stored_rows,
    with_conflicting_columns,
    words_in,
    write_documents,
)
from tests.support import sort_rows, get_query_plan, rows_of
from tillhouse.llm import jaccard_join as module
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tillhouse.llm.minhash import Banding, ngram_hashes
from tillhouse.llm.queries import near_copies
from tillhouse.sources.scratch import materialize


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    tokenized = [words_in(row[1]) for row in rows]
    ngram_sets = [
        {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, 1))}
        for w in tokenized
    ]
    degrees = Counter()
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if 9 * len(ngram_sets[i] & ngram_sets[j]) >= 4 * (
            len(ngram_sets[i]) + len(ngram_sets[j])
        ):
            degrees.update([i, j])
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    cluster_ids = (
        sort_rows(rows[member][:1] for member in members)[0][0] for members in clusters
    )
    return sort_rows(
        (rows[n][0], cluster_id, degrees[n]) for n, cluster_id in enumerate(cluster_ids)
    )


def family(seed: int, count: int) -> list[tuple]:
    """Generate variants of one text with similarities both above and below the threshold."""
    rng, rows = Random(seed), []
    for i in range(count):
        words = random_text(seed, 150).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(150)] = f"edit{rng.randrange(3)}"
        rows.append((1_000 * seed + i, " ".join(words)))
    return rows


def make_edited_text(seed: int, num_edits: int) -> str:
    words = random_text(1, 150).split()
    for position in Random(seed).sample(range(150), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_templated_docs(count: int) -> list[tuple]:
    """Generate documents from one template. Those with little unique text are near-duplicates."""
    return [
        (10_000 + n, f"{random_text(7, 150)} {random_text(100 + n, 5 + n % 40)}")
        for n in range(count)
    ]


def make_chained_docs(count: int) -> list[tuple]:
    """Generate overlapping windows of one long text, forming a chain with no central document."""
    words = random_text(8, 100 + 7 * count).split()
    return [(20_000 + n, " ".join(words[7 * n :][:100])) for n in range(count)]


def test_query_matches_brute_force(spark, medium_dir):
    assert rows_of(near_copies(spark, medium_dir)) == brute_force_jaccard_join(
        stored_rows(medium_dir)
    )


def test_threshold_is_inclusive_and_clusters_are_transitive(spark):
    words = random_text(1, 200).split()
    docs = documents(
        spark, enumerate(" ".join(words[: size + 4]) for size in (100, 80, 64, 51))
    )
    assert rows_of(jaccard_join(docs)) == [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)]


@pytest.fixture
def cell_sizes(monkeypatch):
    """Record the node count and n-gram count of every verified cell."""
    sizes, original_verify = [], module._verify

    def spy_verify(cells, similarity):
        cells = materialize(cells)
        cell_stats_df = cells.groupBy("component", "cell").agg(
            F.count("*"), F.sum(array_size("ngrams"))
        )
        sizes.extend(row[2:] for row in cell_stats_df.collect())
        assert (
            get_query_plan(original_verify(cells, similarity)).count(") Exchange") == 1
        )
        return original_verify(cells, similarity)

    monkeypatch.setattr(module, "_verify", spy_verify)
    return sizes


def test_large_clusters_are_verified_in_bounded_cells_without_losing_edges(
    at_scale, cell_sizes
):
    rows = (
        edge_case_rows()
        + family(1, 300)
        + family(2, 5)
        + make_templated_docs(60)
        + make_chained_docs(40)
    )
    result = jaccard_join(documents(at_scale, rows), SimilarityConfig(tile_ngrams=600))
    assert rows_of(result) == brute_force_jaccard_join(rows)
    assert max(num_ngrams for _, num_ngrams in cell_sizes) < 5 * 600


def test_dedup_matches_brute_force_clusters(spark):
    rows = family(1, 300) + make_templated_docs(60) + make_chained_docs(40)
    deduped_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_ngrams=600)
    )
    assert rows_of(deduped_df.select("doc_id")) == sort_rows(
        {row[1:2] for row in brute_force_jaccard_join(rows)}
    )


def test_shuffle_bytes_scale_near_linearly_with_cluster_size(spark, in_dir):
    metrics = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    shuffle_counter = metrics.head().metricRegistry().counter("shuffleBytesWritten")

    def measure_shuffle_bytes(size: int) -> int:
        # Near-duplicates (a few edited up to and beyond the threshold) plus templated documents.
        variants = [
            (n, make_edited_text(n, 3 + n % 2 if n % 25 == 0 else 1))
            for n in range(size)
        ]
        data_dir = write_documents(
            in_dir,
            [(-1, make_edited_text(0, 0)), *variants, *make_templated_docs(size)],
        )
        bytes_before = shuffle_counter.getCount()
        deduped_df = drop_near_duplicates(read_corpus(spark, data_dir))
        assert sum(row.doc_id < size for row in deduped_df.collect()) < size / 25
        return shuffle_counter.getCount() - bytes_before

    assert 0 < measure_shuffle_bytes(4_000) <= 5 * measure_shuffle_bytes(1_000)


def test_dedup_keeps_one_unchanged_row_per_cluster(spark):
    rows = edge_case_rows() + family(3, 20)
    docs = with_conflicting_columns(documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    deduped = deduped.collect()
    cluster_ids = [
        (cluster_id,)
        for cluster_id in {row[1] for row in brute_force_jaccard_join(rows)}
    ]
    # Two unrelated texts share doc_id 6.
    assert sort_rows(row[:1] for row in deduped) == sort_rows([*cluster_ids, (6,)])
    assert {degree for *_, degree in brute_force_jaccard_join(deduped)} == {0}
    assert {tuple(row[3:]) for row in deduped} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_empty_input_returns_no_clusters(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []


def test_ngram_hashes_are_position_independent():
    texts = ["a b c", "", "x\ta  b\nc", "ab c", "é", " ", "b a", "a"]
    hashes, counts = ngram_hashes(pa.array(["dropped", *texts])[1:], 2)
    tokenized = map(words_in, texts)
    ngrams = [
        tuple(words[start : start + 2])
        for words, n in zip(tokenized, counts)
        for start in range(n)
    ]
    hashes_by_ngram = defaultdict(set)
    for ngram, hash_value in zip(ngrams, hashes, strict=True):
        hashes_by_ngram[ngram].add(hash_value)
    assert list(counts) == [2, 1, 3, 1, 1, 1, 1, 1]
    assert (
        sum(map(len, hashes_by_ngram.values()))
        == len(hashes_by_ngram)
        == len(set(hashes))
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_banding_reaches_target_recall_at_threshold(recall):
    banding = Banding.for_recall(0.8, recall)
    num_pairs = 4_000
    hashes = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    overlapping_sets = hashes[:, :90], hashes[:, 10:]
    left_buckets, right_buckets = (
        banding.buckets(sets.ravel(), np.full(num_pairs, 90))
        for sets in overlapping_sets
    )
    assert banding.recall(0.8) >= recall
    assert (left_buckets == right_buckets).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.015
    )
