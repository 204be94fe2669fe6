"""Shared tokenizer and PII tagger fixtures for the corpus tests."""

import pytest

from gaugelake.llm.bpe.tokenizer import BpeTokenizer, tokenizer_path
from gaugelake.llm.pii.examples import generate_labelled_examples
from gaugelake.llm.pii.tagger import ShapeTagger, train_tagger
from gaugelake.llm.queries import PACKING_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer() -> BpeTokenizer:
    return BpeTokenizer(tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def tagger(spark) -> ShapeTagger:
    return train_tagger(generate_labelled_examples(spark))
