from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    expected_mix_targets,
    with_conflicting_columns,
    write_documents,
)
from tillhouse.sources.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, ids_of):
    clean_texts = {100 + n: random_text(100 + n, 100 + n) for n in range(60)}
    rows = [
        (n, f"{text}\nShare this page", "xyz"[n % 3]) for n, text in clean_texts.items()
    ]
    rows += [
        (200, clean_texts[100], "x"),
        (201, clean_texts[101] + " and more", "x"),
        (202, "spam " * 99, "y"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    docs = docs.selectExpr("*", "0L AS n_chars")
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, pieces = outputs

    def count_ids(stage_rows: list) -> Counter:
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(filtered) == Counter(
        [*clean_texts, 200, 201, 5, 5, 6, 6, None, None, 2**40]
    )
    assert all(row.text == clean_texts.get(row.doc_id, row.text) for row in filtered)
    assert all(row.n_chars == len(row.text) for row in filtered)
    assert count_ids(filtered) - count_ids(exact_deduped) == Counter([100, 5, None])
    assert count_ids(exact_deduped) - count_ids(near_deduped) == Counter([201])

    _, targets = expected_mix_targets([row[:3] for row in near_deduped])
    sampled_words, _ = expected_mix_targets([row[:3] for row in mixed])
    # Source "a" needs a wider tolerance: one document dominates it and cannot be partially sampled.
    assert sampled_words.pop("a") == pytest.approx(targets.pop("a"), abs=15_100)
    assert sampled_words == pytest.approx(targets, rel=0.02)
    assert set(mixed) <= set(near_deduped)

    packed_tokens = Counter()
    for piece in pieces:
        packed_tokens.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert packed_tokens == Counter(
        (row.doc_id, token) for row in mixed for token in ids_of(row.text)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(1), None)]], ids=["empty", "single"]
)
def test_run_writes_output_and_cleans_up_checkpoints(
    spark, in_dir, out_dir, ids_of, rows
):
    session = spark.newSession()
    checkpoint_dir = f"{out_dir}-shared"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    pieces = corpus_pipeline.run(
        session, write_documents(in_dir, rows), out_dir
    ).collect()
    assert [(p.doc_id, p.length) for p in pieces] == [
        (r[0], len(ids_of(r[1]))) for r in rows
    ]
    assert spark.read.parquet(out_dir).collect() == pieces
    assert list(Path(checkpoint_dir).iterdir()) == []
