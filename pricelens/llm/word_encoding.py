"""Encoding texts with a tokenizer file, remembering the ids of words seen before."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

#: Distinct words a worker remembers (about 130 bytes each). Then it forgets the later half: frequent words come early.
REMEMBERED_WORDS = 2_000_000
#: New words that pass through the tokenizer as one text.
WORDS_AT_ONCE = 1000
#: A control character that texts hardly ever hold, put between them.
DIVIDER = "\x01"
#: Characters of text encoded in one go; longer texts form a group of their own.
GROUP_CHARS = 1_000_000


class TextEncoder:
    """Ids of whole texts from a ``tokenizers`` file, without added special tokens.

    A vocabulary that drops white space gives each word the same ids wherever it
    stands, so its words are encoded once and looked up afterwards. Any other
    vocabulary encodes each text whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._known: dict[bytes, bytes] = {}
        whole, *parts = self._packed(["a Bc.\n\t d", "a", "Bc.", "d"])
        self._by_word = whole == b"".join(parts)
        one, around = self._packed([DIVIDER, f"a {DIVIDER} d"])
        self._divider = int.from_bytes(one, "little") if self._by_word and len(one) == 4 and around == parts[0] + one + parts[2] else None

    def _packed(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _packed_words(self, words: list[str]) -> list[bytes]:
        """Like :meth:`_packed` for single words, with many of them in one text where the divider is a token of its own."""
        if self._divider is None:
            return self._packed(words)
        lots = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        found = []
        for lot, ids in zip(lots, self._packed([f" {DIVIDER} ".join(lot) for lot in lots]), strict=True):
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self._divider)).tolist()
            if len(ends) == len(lot) - 1:
                found += [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)], strict=True)]
            else:  # some word holds the divider itself
                found += self._packed(lot)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        if not self._by_word:
            return self._packed([t or "" for t in texts])
        # bytes.split() cuts at ASCII white space only, which every such vocabulary drops.
        words = [(t or "").encode("utf-8").split() for t in texts]
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known = self._known = dict(islice(known.items(), REMEMBERED_WORDS // 2))
        new = list(set().union(*words).difference(known))
        if new:
            known.update(zip(new, self._packed_words([w.decode("utf-8") for w in new]), strict=True))
        return [b"".join(map(known.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def text_groups(rows: Iterable[tuple], chars: int = GROUP_CHARS) -> Iterator[list[tuple]]:
    """Rows whose last item is a text, in groups of bounded total length."""
    group: list[tuple] = []
    held = 0
    for row in rows:
        group.append(row)
        held += len(row[-1] or "") + 100
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def batch_rows(batches, *columns: str) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples of the named columns, converted a slice at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)
