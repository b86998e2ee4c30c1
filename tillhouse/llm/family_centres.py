"""Resolve most links within a large near-duplicate cluster without pairwise comparisons.

A cluster's *centre* is the set of n-grams found in a majority of its members. A member's *diff* is
its symmetric difference from the centre. For a Jaccard threshold ``p / q``, its *slack* is::

    (q - p) * len(ngrams) - (q + p) * len(diff)

Two members meet the threshold if and only if the sum of their slacks, plus ``2 * (q + p)`` for each
n-gram in both diffs, is non-negative. Slack alone therefore proves the links between close
duplicates, and pages that fill the same template with unique words need no further comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    max_by,
    when,
    zeroifnull,
)

from tillhouse.llm.skew import join_salted, store_salted
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize


def slack(size: Column, diff_size: Column, threshold: Fraction) -> Column:
    p, q = threshold.as_integer_ratio()
    return ((q - p) * size.cast("long") - (q + p) * diff_size.cast("long")).alias(
        "slack"
    )


def overlap_weight(threshold: Fraction) -> int:
    return 2 * sum(threshold.as_integer_ratio())


def diff_against_centres(ngram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's ``slack`` and, as ``ngrams``, the part of its diff that others may share.

    ``ngram_sets`` must be salted and materialized, with the columns ``component``, ``members`` (the
    component size), ``node``, ``copies`` and ``ngrams`` (the node's distinct n-grams).
    """
    occurrences = ngram_sets.select(
        "component", "members", explode("ngrams").alias("ngram")
    )
    counts = occurrences.groupBy(occurrences.columns).count().where(col("count") > 1)
    is_central = (2 * col("count") > col("members")).alias("is_central")
    shared_ngrams = materialize(counts.select("component", "ngram", is_central))
    # A centre is at most twice the mean size of its cluster's members, and may be empty.
    central_ngrams = union_all(
        [shared_ngrams.where("is_central"), ngram_sets.select("component").distinct()]
    )
    centres = materialize(
        central_ngrams.groupBy("component").agg(collect_list("ngram").alias("centre"))
    )

    diffs = store_salted(
        join_salted(ngram_sets, centres, ["component"]).select(
            *("component", "node", "copies"),
            array_size("ngrams").alias("size"),
            array_except("centre", "ngrams").alias("lacking"),
            array_except("ngrams", "centre").alias("extra"),
        )
    )
    extras = diffs.select("component", "node", "salt", explode("extra").alias("ngram"))
    shared_extras = join_salted(
        extras, shared_ngrams.where(~col("is_central")), ["component", "ngram"]
    )
    shared_extras = shared_extras.groupBy("node").agg(
        collect_list("ngram").alias("met")
    )
    return diffs.join(shared_extras, "node", "left").select(
        *("component", "node", "copies"),
        slack(col("size"), array_size("lacking") + array_size("extra"), threshold),
        concat("lacking", coalesce("met", array())).alias("ngrams"),
    )


def with_guaranteed_links(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the links implied by slack alone to the output of ``diff_against_centres``.

    ``links`` counts the rows that a node is guaranteed to match. A node with any such link also
    matches its cluster's ``leader``, the node with the highest slack. Only nodes flagged
    ``in_doubt`` can have additional links.
    """
    members = store_salted(members)
    node_slack = col("slack")
    upper_bound = node_slack + overlap_weight(threshold) * array_size("ngrams").cast(
        "long"
    )
    # The number of distinct slack values is bounded by text length, regardless of cluster size.
    slack_levels = members.groupBy("component", "slack").agg(
        F.sum("copies").alias("rows"),
        F.min("node").alias("first"),
        F.max(upper_bound).alias("at_best"),
    )
    available_slack = slack_levels.select(
        "component", node_slack.alias("level"), "rows"
    )
    required_slack = slack_levels.drop("rows").withColumn("level", -node_slack)
    cluster_window = Window.partitionBy("component")
    level_stats = union_all([required_slack, available_slack]).select(
        *("component", "slack"),
        F.sum("rows").over(cluster_window.orderBy(desc("level"))).alias("partners"),
        max_by("first", "slack").over(cluster_window).alias("leader"),
        F.max("slack").over(cluster_window).alias("most_slack"),
        F.max("at_best").over(cluster_window).alias("most_at_best"),
    )
    join_keys = ["component", "slack"]
    may_match = (node_slack + col("most_at_best") >= 0) & (
        upper_bound + col("most_slack") >= 0
    )
    return join_salted(
        members, materialize(level_stats.dropna(subset="slack")), join_keys
    ).select(
        *("component", "node", "copies", "slack", "ngrams", "leader"),
        (
            zeroifnull("partners") - when(node_slack >= 0, col("copies")).otherwise(0)
        ).alias("links"),
        (may_match & (upper_bound > node_slack)).alias("in_doubt"),
    )
