"""Tokenize documents into chunks of token ids, and partition the chunks into pools for packing."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    byte_view,
    sizes_to_offsets,
    ranges,
    split_batches_by_bytes,
)
from tillhouse.llm.corpus import null_to_empty

# Maps texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 22
POOL_BYTES = 1 << 22
POOL_ROWS = 4_096
POOLS_PER_TASK = 32

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{4000}|(?<!\s)\s{4000}")
MAX_WORD_BYTES = 1_000
# Lookup table of the bytes that cannot start a whitespace character in UTF-8.
IS_WORD_START_BYTE = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and the end-of-document token id.

    By default, special token strings in a text are encoded as special tokens, as in ``tokenizers``.
    With ``spell_specials`` they are encoded as plain text, which prevents special token injection.
    """

    definition: str
    end_id: int = 1
    spell_specials: bool = False

    @classmethod
    def load(
        cls, path: str | None = None, end_id: int = 1, spell_specials: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Executors do not need it."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"), end_id, spell_specials)

    def narrowest_type(self) -> str:
        """Return the little-endian unsigned dtype, 16-bit if possible, that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"

    def encoder(self) -> Encoder:
        """Build a function that encodes texts to token ids.

        Plain byte-level BPE runs on ``tiktoken``, which produces the same ids as ``tokenizers`` in
        a quarter of the time but stalls on very long runs of one character class. Such runs, and
        texts that contain a special token, fall back to ``tokenizers``.
        """

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = self.spell_specials
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_fallback(text: str) -> np.ndarray:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        definition = json.loads(self.definition)
        engine = _build_tiktoken_encoding(definition)
        fallback_encoder = partial(_encode_individually, encode_fallback)
        if engine is None:
            return fallback_encoder

        def encode(text: str) -> np.ndarray:
            if len(text) > 20_000 and LONG_RUN_PATTERN.search(text):
                return encode_fallback(text)
            return engine.encode_to_numpy(text, disallowed_special=())

        tokens = engine.token_byte_values()
        token_sizes = np.zeros(engine.n_vocab, np.int32)
        token_sizes[list(map(engine.encode_single_token, tokens))] = list(
            map(len, tokens)
        )
        fast_encoder = partial(_encode_unique_words, encode, engine, token_sizes)
        special_tokens = [] if self.spell_specials else definition["added_tokens"]
        return partial(
            _encode_by_special_tokens,
            [token["content"] for token in special_tokens],
            fallback_encoder,
            fast_encoder,
        )


def _encode_by_special_tokens(
    names: Sequence[str], with_name: Encoder, without: Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts containing any of ``names`` with ``with_name``, and the rest with ``without``."""
    has_special = np.zeros(len(texts), bool)
    for name in names:
        has_special |= np.array(pc.match_substring_regex(texts, re.escape(name)))
    if not has_special.any():
        return without(texts)
    encodings = with_name(texts.filter(has_special)), without(
        texts.filter(~has_special)
    )
    return _gather_encodings(has_special, *encodings, np.arange(len(texts)))


def _gather_encodings(
    in_first: np.ndarray, first: tuple, second: tuple, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather token ids and counts at ``indices`` from texts that were encoded in two groups."""
    ids, counts = map(np.concatenate, zip(first, second))
    positions = (
        np.where(in_first, np.cumsum(in_first), in_first.sum() + np.cumsum(~in_first))
        - 1
    )
    selected = positions[indices]
    return (
        ids[ranges(sizes_to_offsets(counts)[selected], counts[selected])],
        counts[selected],
    )


def _encode_individually(
    encode: Callable[[str], np.ndarray], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [encode(text) for text in texts.cast(pa.large_string()).to_pylist()]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
        list(map(len, ids)), np.int64
    )


def _encode_unique_words(
    encode: Callable[[str], np.ndarray],
    engine: tiktoken.Encoding,
    token_sizes: np.ndarray,
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts by tokenizing each distinct word only once.

    This is safe because no token crosses the boundary before a word's leading space.
    """
    data, offsets = byte_view(texts)
    can_start_word = np.append(IS_WORD_START_BYTE[data], False)
    can_start_word[offsets] = False
    word_bounds = np.sort(
        np.append(np.flatnonzero((data == 32) & can_start_word[1:]), offsets),
        kind="stable",
    )
    words = to_binary_array(data, np.diff(word_bounds)).dictionary_encode()

    # Words with a leading space can be concatenated and encoded in a single call.
    word_bytes, word_offsets = byte_view(words.dictionary)
    sizes = np.diff(word_offsets)
    padded = np.pad(word_bytes, (0, 2))
    has_leading_space = (padded[word_offsets[:-1]] == 32) & IS_WORD_START_BYTE[
        padded[word_offsets[:-1] + 1]
    ]
    batchable = has_leading_space & (sizes > 1) & (sizes <= MAX_WORD_BYTES)
    joined_text = word_bytes[np.repeat(batchable, sizes)].tobytes().decode()
    ids = engine.encode_to_numpy(joined_text, disallowed_special=())
    counts = np.diff(
        np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), sizes_to_offsets(sizes[batchable])
        )
    )
    unbatched = _encode_individually(encode, words.dictionary.filter(~batchable))

    ids, counts = _gather_encodings(
        batchable, (ids, counts), unbatched, words.indices.to_numpy()
    )
    return ids, np.diff(sizes_to_offsets(counts)[np.searchsorted(word_bounds, offsets)])


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE with ids in merge order to ``tiktoken``, or else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if np.any(np.diff([model["vocab"][token] for token in merged_tokens]) <= 0):
        return None
    # Printable non-space bytes map to themselves, and the rest to code points from U+0100 in order.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 32
    ]
    remapped_bytes = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
    )
    tokens = [*map(chr, [*printable_bytes, *remapped_bytes]), *merged_tokens]
    ranks = {
        token.translate(remapped_bytes).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _compute_chunk_bounds(
    row_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows every ``capacity`` ids and return each chunk's row index, start and length."""
    chunk_counts = -(-row_lengths // capacity)
    row_indices = np.repeat(np.arange(len(row_lengths)), chunk_counts)
    starts = ranges(0, chunk_counts) * capacity
    return row_indices, starts, np.minimum(row_lengths[row_indices] - starts, capacity)


def tokenize_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    id_type: str = "<u4",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize each full text, append the end-of-document id, and split every ``capacity`` ids.

    Each chunk has the ``key`` column, ``row_no``, ``start``, ``length``, ``doc_tokens`` and binary
    ``ids``. Every input row gets a unique ``row_no``, which distinguishes duplicate rows and keys.
    Null or empty text produces only the end-of-document id.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, counts = encode(batch["text"])
            flat_ids = np.insert(ids, np.cumsum(counts), vocabulary.end_id).astype(
                id_type
            )
            row_indices, starts, lengths = _compute_chunk_bounds(counts + 1, capacity)
            yield pa.record_batch(
                {
                    key: batch[key].take(row_indices),
                    "row_no": batch["row_no"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": counts[row_indices] + 1,
                    "ids": to_binary_array(flat_ids, lengths * flat_ids.itemsize),
                }
            )

    texts_df = docs.select(key, null_to_empty().alias("text"))
    # Sort first so that row numbers are deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions(key, "text")
    numeric_fields = "row_no bigint, start bigint, length bigint, doc_tokens bigint"
    numbered_df = sorted_df.withColumn("row_no", monotonically_increasing_id())
    return numbered_df.mapInArrow(
        tokenize, f"{key} {texts_df.dtypes[0][1]}, {numeric_fields}, ids binary"
    )


def compute_pool_count(docs: DataFrame) -> int:
    """Return the pool count that keeps each within ``POOL_BYTES`` of text and ``POOL_ROWS`` rows."""
    row_bytes = greatest(octet_length(null_to_empty()), lit(POOL_BYTES // POOL_ROWS))
    return math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / POOL_BYTES)


def group_into_pools(chunks: DataFrame, num_pools: int) -> GroupedData:
    """Hash each chunk to a ``pool``, avoiding skew from sources, duplicates or long documents.

    Pools are assigned to tasks round-robin, with at most ``POOLS_PER_TASK`` per task.
    """
    shuffle_partitions = int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        num_pools, max(shuffle_partitions, math.ceil(num_pools / POOLS_PER_TASK))
    )
    pool_id = pmod(xxhash64("row_no", "start"), lit(num_pools))
    assigned_df = chunks.withColumns(
        {"pool": pool_id, "task": (pool_id % num_tasks).cast("int")}
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy("task", "pool")
