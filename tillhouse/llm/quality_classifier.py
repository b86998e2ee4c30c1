"""Score document quality with a sparse rule ensemble over text statistics.

The model is fitted on a bounded sample of labelled documents, and only their statistics are
collected to the driver. Scoring is a single scan with no shuffle or Python UDFs, and computes only
the statistics referenced by the selected rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.llm.corpus import materialize_labelled_sample
from tillhouse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tillhouse.llm.text_statistics import compute_text_statistics


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a model on up to ``max_examples`` documents with a 0 or 1 ``quality`` in ``labels``.

    Labels with a null or no matching document are skipped. An id with several labels is positive if
    any of them is, and an id with several texts uses the maximum text value. Single-class labels
    produce a model with no rules, and empty labels produce a model that always scores 0.5. Print
    the model to inspect its rules.
    """
    examples = compute_text_statistics(
        materialize_labelled_sample(docs, labels, "quality", max_examples), "quality"
    )
    table = examples.toArrow()
    # Sort so that the fit does not depend on how the rows were partitioned.
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = {
        name: table[name].to_numpy().astype(float) for name in table.column_names
    }
    targets = features.pop("quality")
    return fit_rule_ensemble(features, targets)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``objection`` (strongest negative rule).

    The score depends only on the full, untruncated text, so duplicate rows get the same score. Null
    text is scored as empty text. A statistic equal to a threshold is treated as below it. Ids may
    be null or duplicated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return compute_text_statistics(docs, "doc_id", model.statistics).select(
        "doc_id",
        model.probability().alias("score"),
        model.strongest_objection().alias("objection"),
    )
