"""Ids of the caching encoder against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest

from coedit.llm import encoding

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    from tokenizers import Tokenizer

    # So little room that pieces are forgotten all the time.
    monkeypatch.setattr(encoding, "MAX_PIECES", 50)
    path = os.path.join(FOLDER, name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(4)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\0", " ", "　", ",", ".", "...", "'s", "_", "-", "1", "22",
             "½", "é", "é", "́", "ß", "İ", "word", "Word", "the", "中", "文", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6000)]
    encoder = encoding.TextEncoder(path)
    for at in range(0, len(texts), 200):
        part = texts[at:at + 200]
        for text, ids in zip(part, encoder.encode(part)):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
