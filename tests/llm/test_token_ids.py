"""Token ids of cached words against the tokenizer run on whole texts."""

from __future__ import annotations

import random
from array import array
from pathlib import Path

import pytest

from actibin.llm.packing import WordIds, default_tokenizer

# Made-up pieces: double spaces, ellipses, letters that come apart when lower-cased.
PIECES = ["one", "end", "end.", "..", "...", ",", ".", " ", "  ", "\n", "\t", "\xa0", "İ", "İ,", "Σ", "ΟΔΟΣ", "σ.", "don't", "'S",
          "é", "é", "̇", "12", "½", "日本", "語。", "ẞ", "<|endoftext|>", "</w>", "‍"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(default_tokenizer()).read_text(encoding="utf-8")


def test_ids_equal_those_of_the_tokenizer_whatever_was_seen_before(tokenizer_json):
    pick, seen = random.Random(5), WordIds(tokenizer_json)
    texts = ["One  sentence. Another", "end. end..", "", "İ,"]
    texts += ["".join(pick.choices(PIECES, k=pick.randint(0, 9))) for _ in range(5000)]
    pick.shuffle(texts)
    for text in texts:
        ids = seen.document(text)
        assert list(array("I", ids)) == [*seen.tokenizer.encode(text, add_special_tokens=False).ids, 0], text
    fresh = WordIds(tokenizer_json)
    assert [fresh.document(t) for t in reversed(texts)] == [seen.document(t) for t in reversed(texts)]


def test_words_before_signs_are_encoded_together(tokenizer_json, monkeypatch):
    seen, alone = WordIds(tokenizer_json), []
    encode_one = WordIds._ids
    monkeypatch.setattr(WordIds, "_ids", lambda self, text: alone.append(text) or encode_one(self, text))
    text = " ".join(f"{a}{b}{sign}" for a in "abcdeé" for b in "xyz" for sign in ("***", "!"))  # made up
    ids = seen.document(text)
    assert sorted(alone) == ["!", "***"]
    assert list(array("I", ids)) == [*seen.tokenizer.encode(text, add_special_tokens=False).ids, 0]
