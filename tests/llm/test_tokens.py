import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillhouse.llm.tokens import Vocabulary

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\t", " ", "\x1c", "'s", "'LL", "<|endoftext|>", "7"]
)


@pytest.fixture(scope="module")
def encode(vocabulary):
    """Return a function that batch-encodes texts and appends the EOS ID to each text's token IDs."""
    encoder = vocabulary.encoder()

    def encode_batch(texts):
        ids, counts = encoder(pa.array(texts, pa.string()))
        return [
            [*token_ids.tolist(), 1]
            for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]

    return encode_batch


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_fast_encoder_matches_tokenizers_library(encode, ids_of, texts):
    assert encode(texts) == list(map(ids_of, texts))


def test_encoders_agree_on_every_vocabulary_token(vocabulary, encode, ids_of):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    assert encode(texts) == list(map(ids_of, texts))


def test_encoders_agree_on_all_whitespace_characters(encode, ids_of):
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    texts = [
        f"a{space} {other}b{other}{space} "
        for space in spaces
        for other in [*spaces, "", "é"]
    ]
    assert encode(texts) == list(map(ids_of, texts))


@pytest.mark.parametrize("run", [" ", "a", "ab1-"])
def test_tokenizes_very_long_repeated_runs(encode, ids_of, run):
    assert encode([f"x {run * 100_000}x"]) == [ids_of(f"x {run * 100_000}x")]


def test_special_token_text_maps_to_its_id_unless_spell_specials_is_set(
    vocabulary, encode
):
    text = "a <|endoftext|> b"
    assert encode([text]) == [[64, 220, 50256, 275, 1]]
    plain_text_ids, _ = Vocabulary.load(spell_specials=True).encoder()(pa.array([text]))
    assert 50256 not in plain_text_ids
    assert (
        Tokenizer.from_str(vocabulary.definition).decode(plain_text_ids.tolist())
        == text
    )


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = Tokenizer.from_str(vocabulary.definition).encode(
        "A  Cat", add_special_tokens=False
    )
    assert list(vocabulary.encoder()(pa.array(["A  Cat"]))[0]) == expected.ids
