"""Ids of single words from a byte-level BPE tokenizer file, without its whole-text overhead."""

from __future__ import annotations

import os
import string
import unicodedata

from tokenizers import Tokenizer

PUNCTUATION = string.punctuation


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes stretches of text that no token crosses.

    Letters followed by punctuation are two words to these tokenizers, and go
    straight to the merge step; everything else takes the library's whole path.
    ``lower`` says that the tokenizer lower-cases and composes letters first.
    """

    def __init__(self, tokenizer_json: str, lower: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.lower = lower

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spelled(self, text: str) -> str:
        return text if text.isascii() and " " not in text else text.encode().decode("latin-1").translate(self.letters)

    def word_ids(self, word: str, blank: str = "") -> list[int]:
        """Ids of ``blank`` (one blank or nothing) and ``word``, which must hold no white space at its ends."""
        stem = word.rstrip(PUNCTUATION)
        plain = stem
        if self.lower:
            plain = stem.lower()
            if not plain.isascii() and ("Σ" in stem or not unicodedata.is_normalized("NFC", stem)):
                plain = ""
        if not plain.isalpha():
            return self.ids(blank + word)
        ids = [t.id for t in self.merge(self._spelled(blank + plain))]
        return ids + [t.id for t in self.merge(word[len(stem):])] if len(stem) < len(word) else ids
