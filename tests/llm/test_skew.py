import pytest

from tillhouse.llm import skew
from tillhouse.llm.skew import split_by_bloom_filter


@pytest.mark.parametrize(
    "most_blocks, by_chance",
    [(skew.SIEVE_BLOCKS, 0.002), (200, 0.16)],
    ids=["sized", "overfull"],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, most_blocks, by_chance
):
    monkeypatch.setattr(skew, "SIEVE_BLOCKS", most_blocks)
    num_keys = 3 * 200 * skew.KEYS_PER_BLOCK
    num_non_keys = 100_000
    matched_df, unmatched_df = split_by_bloom_filter(
        spark.range(num_keys + num_non_keys), spark.range(num_keys)
    )
    assert matched_df.where(f"id < {num_keys}").count() == num_keys
    assert (
        matched_df.count() - num_keys
        == num_non_keys - unmatched_df.count()
        < by_chance * num_non_keys
    )


def test_null_key_matches_and_empty_key_set_matches_nothing(spark):
    df = spark.range(3).selectExpr("nullif(id, 0) AS key")
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, df.where("key IS NULL"))
    ] == [1, 2]
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, df.limit(0))
    ] == [0, 3]
