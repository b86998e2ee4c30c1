from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """A reference encoder that calls ``tokenizers`` directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
