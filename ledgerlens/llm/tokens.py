"""Token ids of texts, as unsigned 32-bit little-endian bytes.

Every encoder returns what the tokenizer file's own library returns, and strings of
special tokens are ordinary text. Two common kinds of tokenizer have a quicker way.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np

from .common import BLOCK

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 250_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that the quick matcher could run out of stack.
LONG_GAP = re.compile(r"\s{5000}")
#: A cut before this space changes no id.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> str:
    """Byte-level vocabularies write each byte as one printable character: itself, or else the next from 256 on."""
    others = iter(range(256, 512))
    return "".join(chr(b if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255 else next(others)) for b in range(256))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordIds(dict):
    """Ids of words by a lower-casing byte-level tokenizer with word ends.

    Such a tokenizer drops white space and cuts between letters and punctuation, so a
    text's ids are those of its words in a row. Each word is tokenized when first met.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        stem = text.rstrip(punctuation)
        if stem != text and stem and stem.lower()[-1].isalnum() and "'" not in text:
            cut = len(stem.encode())
            ids = self[word[:cut]] + self[word[cut:]]
        elif text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = packed([t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.letters))])
        else:
            ids = packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        parts, start = [], 0
        while start < len(text):
            end = text.find(b" ", start + BLOCK)
            end = end if end >= 0 else len(text)
            parts.append(b"".join(map(self.__getitem__, text[start:end].translate(LOWER).split())))
            start = end
        return b"".join(parts)


def merge_ranks(path: str) -> dict[bytes, int] | None:
    """The vocabulary of a plain byte-level tokenizer whose ids follow the order of its merges; else None."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    if (spec.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True)
            or model.get("type") != "BPE" or model.get("end_of_word_suffix")):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    number = {c: i for i, c in enumerate(byte_letters())}
    added = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(map(number.__getitem__, t)): i for t, i in model["vocab"].items() if t not in added}


@lru_cache(maxsize=1)
def full_encoder(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def merge_encoder(path: str, ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """An encoder that merges bytes by rank; stretches with very long gaps go to the full tokenizer."""
    import tiktoken

    quick = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(data: bytes) -> bytes:
        text = data.decode()
        parts, start = [], 0
        while start < len(text):
            cut = SINGLE_SPACE.search(text, start + BLOCK)
            block = text[start:cut.start() if cut else len(text)]
            parts.append(packed(full_encoder(path).encode(block, add_special_tokens=False).ids if LONG_GAP.search(block)
                                else quick.encode_ordinary(block)))
            start += len(block)
        return b"".join(parts)

    return encode


@lru_cache(maxsize=1)
def text_encoder(path: str) -> Callable[[bytes], bytes]:
    """A function from a text in UTF-8 to its ids. A Python worker keeps it for its next tasks."""
    if ranks := merge_ranks(path):
        return merge_encoder(path, ranks)
    tokenizer = full_encoder(path)
    if getattr(tokenizer.model, "end_of_word_suffix", None) and "lowercase" in str(tokenizer.normalizer).lower():
        return WordIds(tokenizer).of
    return lambda text: packed(tokenizer.encode(text.decode(), add_special_tokens=False).ids)
