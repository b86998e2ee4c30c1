"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve the
document columns. ``run`` checkpoints each result to shared storage, so losing an executor
recomputes at most part of one stage.

In every stage, null text is treated as empty, very long texts are processed in full, ids and
sources may be null or duplicated, and empty input produces empty output. Columns other than
``doc_id``, ``text`` and ``source`` pass through the first four stages regardless of their names,
and are ignored by the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import PIECE_REPORT_COLUMNS
from tillhouse.llm.tokens import Vocabulary
from tillhouse.sources.files import TemporaryDirectory
from tillhouse.sources.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    short_lived_scratch,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove frequent lines from the rest.

    Empty texts are dropped, and duplicate rows get the same verdict. If an ``n_chars`` column is
    present, it is assumed to hold the text length and is recomputed.
    """
    filtered_df = filter_by_quality(docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ties are broken arbitrarily."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, breaking ties arbitrarily."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``.

    Null is treated as its own source, and duplicate rows are sampled independently.
    """
    return apply_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its position and token ``ids``.

    ``row_no`` distinguishes duplicate rows. An empty text produces only the EOS token, and a long
    text spans multiple sequences.
    """
    return pack_documents(docs, Vocabulary.load()).select(*PIECE_REPORT_COLUMNS, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the written pieces.

    Output goes to ``output_dir``, which must not exist yet, or to scratch space that lasts for the
    lifetime of the application. Each checkpoint is deleted as soon as the next stage has written
    its result.
    """
    output_path = output_dir or new_scratch_path(spark)
    docs = read_corpus(spark, sf_dir)
    previous_dir = None
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = (
            TemporaryDirectory(spark, get_checkpoint_dir(spark))
            if stage_number < len(STAGES)
            else None
        )
        path = f"{stage_dir.path}/{name}" if stage_dir else output_path
        with short_lived_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(path)
        previous_dir = stage_dir
    return docs
