"""Encoding by pieces gives the tokens of whole texts, and a word that was met is not encoded again."""

import os
import random

import numpy as np
import pytest

from keelson.llm.tokens import ID, TOKENIZER_FILE, Encoder

# Where a cut could go wrong: white space of all kinds, signs next to letters, an added token and its parts.
PARTS = [
    *" \n\t\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000",
    *"aBéà×÷Жя҂中䀀1',.!-\u2019\x00\U0001f600\u0301ª²",
    *("'re", "'s", "<|endoftext|>", "<|", "endoftext", "|>"),
]


@pytest.fixture
def encode():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_cuts_keep_the_tokens_of_whole_texts(encode):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(20_000)]
    whole = encode._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert encode(texts) == [np.array(x.ids, ID).tobytes() for x in whole]


def test_a_known_word_is_not_encoded_again_with_other_punctuation(encode, monkeypatch):
    encode(["The old house. The garden, too"])
    encoded = []
    monkeypatch.setattr(encode, "_encode", lambda texts, plain=encode._encode: encoded.extend(texts) or plain(texts))
    encode(["The house, too. The old garden!"])
    assert [text for text in encoded if text] == ["!"]
