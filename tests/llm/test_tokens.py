"""Token files and piece encoding against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from starmart.llm import pieces


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_long_and_short_stretches_agree(folder, monkeypatch):
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        model = pieces.PieceModel(f.read())
    words = [" " + "ab==" * 20 + "the" * 9, "   x", "=" * 70]
    want = model.encode_words(words)
    monkeypatch.setattr(pieces, "LONG_STRETCH", 1)
    assert model.encode_words(words) == want
