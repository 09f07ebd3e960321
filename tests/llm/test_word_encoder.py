"""Encoding word by word gives the ids of the whole text."""

from __future__ import annotations

import pyarrow as pa
import pytest

from heatwatch.llm.token_files import WordEncoder, tokenizer_json


# Made-up texts; some letters become a letter and a mark when normalized.
@pytest.mark.parametrize("text", ["", "it's. A1,b!?", "caf\u00e9,..9", "\u0130.x", "\u0958.,", "\ufb1d!", "a\x1cb\x85c"])
def test_words_give_the_ids_of_the_text(text):
    encoder = WordEncoder(tokenizer_json())
    ids, counts = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert counts.tolist() == [len(ids)]
