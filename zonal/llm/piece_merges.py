"""Pieces of a byte-pair SentencePiece model: words taken apart by merges, and ids read back as text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece

BLANK = "▁"
#: what follows a blank: a word with any further blanks before it, or the blanks that end a text
_WORDS = re.compile(" ( *[^ ]+| *)")
_NONE = np.iinfo(np.int64).max


def words_of(text: str) -> list[str]:
    """A text's words, each without the one blank that stands before it; no piece spans two of them."""
    text = text.replace(BLANK, " ")
    words = text.split(" ")
    return _WORDS.findall(" " + text) if "" in words else words


class Vocabulary:
    """A model's pieces, and the ids of words met before, as bytes of 32-bit numbers.

    At most ``kept`` words stay, then it starts afresh.  Words longer than ``longest`` are hardly met twice and never stay."""

    def __init__(self, model_file: str, kept: int = 200_000, longest: int = 40):
        self.kept, self.longest = kept, longest
        self.words: dict[str, bytes] = {}
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.texts = [""] * size
        self.bytes = {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) for i in range(size) if model.is_byte(i)}
        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[[b[0] for b in self.bytes.values()]] = list(self.bytes)
        for i in range(size):
            if not (i in self.bytes or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.texts[i] = model.id_to_piece(i)
        ids = {piece: i for i, piece in enumerate(self.texts) if piece}
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[[ord(piece) for piece in ids if len(piece) == 1]] = [i for piece, i in ids.items() if len(piece) == 1]
        # the pairs of pieces that make a piece; lower ranks merge first
        merges = sorted((ids[piece[:k]] * size + ids[piece[k:]], -int(model.get_score(i)), i)
                        for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids)
        self.pairs, self.ranks, self.made = np.array([*merges, (_NONE, 0, 0)], np.int64).T.copy()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every text."""
        split = [words_of(text) if text else [] for text in texts]
        if len(self.words) > self.kept:
            self.words.clear()
        new = list(set().union(*split).difference(self.words))
        short = [w for w in new if len(w) <= self.longest]
        self.words.update(zip(short, self._merged(short)))
        long = {w: self._merged_long(w) for w in new if len(w) > self.longest}
        known = self.words | long if long else self.words
        return [b"".join([known[w] for w in words]) for words in split]

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the characters of all words, and the number of each one's word; a character that is no piece is spelled in bytes."""
        text = "".join([BLANK + w for w in words]).replace(" ", BLANK)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ids, word = self.letters[codes].astype(np.int64), np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        spelled = ids < 0
        if spelled.any():
            long = np.where(spelled, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
            ids, word, places = np.repeat(ids, long), np.repeat(word, long), np.repeat(spelled, long)
            ids[places] = self.byte_ids[np.frombuffer(codes[spelled].tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, word

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of a pair in the table of merges, or -1."""
        pair = left * len(self.texts) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, -1)

    def _merged(self, words: list[str]) -> list[bytes]:
        """The ids of many short words: in every turn each word makes its best merge, of equal ones the leftmost."""
        if not words:
            return []
        ids, word = self._letters(words)
        merge = np.append(np.where(word[:-1] == word[1:], self._merge_of(ids[:-1], ids[1:]), -1), -1)
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(np.where(merge < 0, _NONE, (self.ranks[merge] << 32) + np.arange(len(ids))), first)
            open_ = np.repeat(best < _NONE, np.diff(first, append=len(ids)))
            done.append((word[~open_], ids[~open_]))
            at = best[best < _NONE] & 0xFFFFFFFF
            ids[at] = self.made[merge[at]]
            stays = open_.copy()
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            ids, word, merge = ids[stays], word[stays], merge[stays]
            for left in (at[at > 0] - 1, at[at < len(ids) - 1]):
                merge[left] = np.where(word[left] == word[left + 1], self._merge_of(ids[left], ids[left + 1]), -1)
            merge[-1:] = -1
        word, ids = map(np.concatenate, zip(*done))
        flat = ids[np.argsort(word, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(word))).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def _merged_long(self, word: str) -> bytes:
        """The ids of a word of any length: a merge only looks at the parts beside it."""
        ids = self._letters([word])[0]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merge = self._merge_of(ids[:-1], ids[1:])
        at = np.flatnonzero(merge >= 0)
        parts = ids.tolist()
        ready = list(zip(self.ranks[merge[at]].tolist(), at.tolist(), ids[at].tolist(), ids[at + 1].tolist(), self.made[merge[at]].tolist()))
        heapify(ready)
        while ready:
            _, i, left, right, made = heappop(ready)
            j = after[i]
            # either side may have merged with another part since
            if parts[i] != left or j == end or parts[j] != right:
                continue
            parts[i], parts[j] = made, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for h, k in ((before[i], i), (i, after[i])):
                if h >= 0 and k < end:
                    found = int(self._merge_of(np.int64(parts[h]), np.int64(parts[k])))
                    if found >= 0:
                        heappush(ready, (int(self.ranks[found]), h, parts[h], parts[k], int(self.made[found])))
        return np.array([i for i in parts if i >= 0], np.int32).tobytes()

    def text(self, ids: list[int]) -> str:
        """Pieces side by side, byte pieces read as UTF-8, without the blank before the first word."""
        if self.bytes.keys().isdisjoint(ids):
            whole = "".join([self.texts[i] for i in ids])
        else:
            whole = b"".join([self.bytes.get(i) or self.texts[i].encode() for i in ids]).decode(errors="replace")
        return whole.replace(BLANK, " ")[1:]
