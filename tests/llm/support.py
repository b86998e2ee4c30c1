"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sort_rows
from tillhouse.llm.corpus import WORD_PATTERN
from tillhouse.sources.readers import literal_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
PYTHON_PLAN_OPERATORS = ("Python", "Pandas", "Arrow")

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """doc key salt digest size length word word_no line host holder node copies rank spans
    row_no start kind tokens count content stratum words lines n_words score terms end query_no
    vector cell slack ngrams""".split()


def random_text(seed: int, num_words: int = 80) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank/tiny/long texts, and duplicate rows and ids."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\t\r\n", "a"),
        (4, "x", "b"),
        (5, random_text(5), None),
        (5, random_text(5), None),
        (6, random_text(6), "a"),
        (6, random_text(7) + "\n" + random_text(6, 20), "b"),
        (None, random_text(6), "a"),
        (None, random_text(8), "b"),
        (None, None, None),
        (-(2**40), "😀 ünï cödé 漢字\x00 " * 30, "é"),
        (2**40, random_text(9, 30_000) + "\n" + random_text(5), "a"),
        (7, "a" * 5_000, "b"),
        (8, "ab " * 3_000, "b"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return literal_rows(spark, rows_with_source, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_table(
    folder: Path, name: str, rows: Iterable[Sequence], **column_types: pa.DataType
) -> str:
    folder.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder: Path, rows: Iterable[Sequence]) -> str:
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    return write_table(folder, "documents", rows, **column_types)


def stored_rows(
    folder: str, table_name: str = "documents", columns: Sequence[str] = ()
) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(
        zip(*table.select(columns or ["doc_id", "text", "source"]).to_pydict().values())
    )


def expected_mix_targets(rows: list[tuple]) -> tuple[dict, dict]:
    """Return each source's word count and mix target, by iteratively capping and redistributing."""
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(words_in(text))
    weights = {
        name: weight for (name,), weight in zip(sort_rows(zip(sizes)), cycle([5, 2, 1]))
    }
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return sizes, capped_targets | shares
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]
