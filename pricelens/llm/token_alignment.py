"""Groups of tokens in which two tokenizers cover the same bytes.

Vocabulary A is byte-level BPE in a ``tokenizers`` file, vocabulary B a
``sentencepiece`` model that puts a space before the text. Both read a space and the
text. Wherever a token of A and a token of B end at the same byte, a group closes.

Any byte range of a text gives a fragment: the tokens that end in the range, each
marked if it closes a group. Tokens up to the first mark are the fragment's open
prefix, those after the last one its open suffix, and what lies between is closed
groups. Putting two neighbouring fragments together joins the left one's suffix with the
right one's prefix. This is associative, so the fragments of a very long text are
computed in separate tasks and composed as a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from .storage import materialise
from .word_encoding import batch_rows, text_groups

#: Bytes of a range; longer texts are cut into several.
RANGE_BYTES = 1 << 16
#: Text that neighbouring ranges may both read to find their tokens.
SHARED_BYTES = 1 << 12
#: Fragments composed at once.
BRANCHES = 8
#: Distinct words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: The space between two words; one at a text's end is no gap, since vocabulary B adds none to an empty text.
WORD_GAP = re.compile(r"(?<=\S) (?!\Z)")

ALIGNED = "doc_id long, a binary, b binary"
DESCRIBED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
FRAGMENTS = "row long, doc_id long, at int, sound boolean, a binary, b binary"


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow in
    order from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes by id, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        n = self.lengths[ids]
        ends = np.cumsum(n)
        return self.data[np.repeat(self.starts[ids] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


class TokenizerPair:
    """Both tokenizers, applied to texts in UTF-8 that begin with the added space."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        byte = byte_level_alphabet()
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size(with_added_tokens=True))]
        self.a = Vocabulary([bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names])
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces])

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        words = [t.decode("utf-8") for t in texts]
        return ([e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)],
                self._b.encode([w[1:] for w in words], num_threads=1))


@lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def _covers(vocabulary: Vocabulary, ids: list[list[int]], texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens' bytes spell exactly."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    owner = np.repeat(np.arange(len(texts)), [len(own) for own in ids])
    sizes = np.array([len(t) for t in texts])
    sound = np.bincount(owner, vocabulary.lengths[flat], len(texts)).astype(np.int64) == sizes
    spelt = vocabulary.joined(flat[sound[owner]])
    wanted = np.frombuffer(b"".join(t for t, s in zip(texts, sound) if s), np.uint8)
    sound[np.repeat(np.arange(len(texts)), np.where(sound, sizes, 0))[spelt != wanted]] = False
    return sound


def aligned_tokens(pair: TokenizerPair, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]:
    """For each text both token sequences and where their tokens end; None if either doesn't spell the text.

    A token is its id times two, plus one if it closes a group.
    """
    both = pair.encode(texts)
    sound = _covers(pair.a, both[0], texts) & _covers(pair.b, both[1], texts)
    begins = np.cumsum([0] + [len(t) if s else 0 for t, s in zip(texts, sound)])
    reached = np.zeros((2, begins[-1] + 1), bool)
    ids, ends, cuts = [], [], []
    for side, vocabulary, own in zip(reached, (pair.a, pair.b), both):
        own = [i if s else [] for i, s in zip(own, sound)]
        cuts.append(np.cumsum([0] + list(map(len, own))).tolist())
        ids.append(np.fromiter(chain.from_iterable(own), np.uint32, cuts[-1][-1]))
        ends.append(np.cumsum(vocabulary.lengths[ids[-1]]))
        side[ends[-1]] = True
    tokens = [i * 2 + reached[1 - side, e] for side, (i, e) in enumerate(zip(ids, ends))]
    for whole, begin, a, a_end, b, b_end in zip(sound.tolist(), begins.tolist(), cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
        yield (tokens[0][a:a_end], tokens[1][b:b_end], ends[0][a:a_end] - begin, ends[1][b:b_end] - begin) if whole else None


class WordFragments:
    """Whole texts composed of their words' fragments, each distinct word aligned once.

    Words are what single spaces after other characters part. Both vocabularies
    have a token end at each such place.
    """

    def __init__(self, pair: TokenizerPair):
        self._pair, self._a, self._b, self._unsound = pair, {}, {}, set()

    def align(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Tokens of A and B of each text, none if its words aren't spelt exactly."""
        words = [WORD_GAP.split(t) for t in texts]
        if len(self._a) > REMEMBERED_WORDS:
            self._a.clear()
            self._b.clear()
            self._unsound.clear()
        self._learn(set().union(*words).difference(self._a))
        for text, own in zip(texts, words):
            if text and self._unsound.isdisjoint(own):
                yield b"".join(map(self._a.__getitem__, own)), b"".join(map(self._b.__getitem__, own))
            else:
                yield b"", b""

    def _learn(self, words: set[str]) -> None:
        """Align words, most of them as one text, which is faster; white space ends only a text's last word."""
        alone = [w for w in words if not w or w[-1].isspace()]
        joined = list(words.difference(alone))
        found = None
        if joined:
            spelt = [b" " + w.encode("utf-8") for w in joined]
            [found] = aligned_tokens(self._pair, [b"".join(spelt)])
        if found:
            ends = np.cumsum([len(w) for w in spelt])
            for known, tokens, token_ends in zip((self._a, self._b), found[:2], found[2:]):
                data, cuts = tokens.tobytes(), (4 * np.searchsorted(token_ends, ends, "right")).tolist()
                known.update(zip(joined, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
        else:
            alone += joined
        for word, own in zip(alone, aligned_tokens(self._pair, [b" " + w.encode("utf-8") for w in alone]) if alone else ()):
            self._a[word], self._b[word] = (own[0].tobytes(), own[1].tobytes()) if own else (b"", b"")
            if not own:
                self._unsound.add(word)


@lru_cache(maxsize=1)
def word_fragments(a_path: str, b_path: str) -> WordFragments:
    return WordFragments(tokenizer_pair(a_path, b_path))


def _gap(text: bytes, at: int, step: int) -> int:
    """The nearest space from ``at`` on, or back from it, with a character other than white space before it.

    No token of either vocabulary reaches across such a place, nor does what follows
    change the tokens before. The text's begin and end serve as well, but not a space
    at its end, since vocabulary B adds none to an empty text.
    """
    while 0 < at < len(text):
        at = text.find(b" ", at) if step > 0 else text.rfind(b" ", 0, at + 1)
        if at <= 0:
            break
        if at < len(text) - 1 and not text[max(0, at - 4):at].decode("utf-8", "ignore")[-1:].isspace():
            return at
        at += step
    return len(text) if step > 0 and at else 0


def byte_ranges(text: bytes, size: int = RANGE_BYTES, shared: int = SHARED_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Ranges ``(start, end)`` that cover a text, each with the stretch ``(begin, stop)`` that settles its tokens.

    A range ends anywhere, also inside a character. Only where words are longer
    than ``shared`` bytes does it end between two of them, so that no long stretch is read twice.
    """
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        begin, stop = _gap(text, start, -1), _gap(text, end, 1)
        if stop - _gap(text, end, -1) > shared:
            end = stop
        yield start, end, begin, stop
        start = end


def _align_short(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    fragments = word_fragments(a_path, b_path)
    for group in text_groups(batch_rows(batches, "doc_id", "text")):
        a, b = zip(*fragments.align([t for _, t in group]))
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in group], pa.int64()), pa.array(a, pa.binary()),
                                          pa.array(b, pa.binary())], ["doc_id", "a", "b"])


def _fragments(texts: DataFrame, a_path: str, b_path: str, size: int) -> DataFrame:
    """Fragments of long texts, whose ranges are dealt out to all tasks."""

    def cut(batches):
        row = TaskContext.get().partitionId() << 32
        for doc_id, text in batch_rows(batches, "doc_id", "text"):
            text = b" " + text.encode("utf-8")
            for at, (start, end, begin, stop) in enumerate(byte_ranges(text, size)):
                yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "at": at, "start": start - begin,
                                                   "end": end - begin, "stretch": text[begin:stop]}], schema=ranges)
            row += 1

    ranges = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                        ("stretch", pa.binary())])

    def align(batches):
        pair = tokenizer_pair(a_path, b_path)
        for row, doc_id, at, start, end, stretch in batch_rows(batches, *ranges.names):
            [found] = aligned_tokens(pair, [stretch])
            a, b = (tokens[(ends > start) & (ends <= end)].tobytes() for tokens, ends in zip(found[:2], found[2:])) if found else (b"", b"")
            yield pa.RecordBatch.from_pydict({
                "row": [row], "doc_id": pa.array([doc_id], pa.int64()), "at": pa.array([at], pa.int32()), "sound": [found is not None],
                "a": pa.array([a], pa.binary()), "b": pa.array([b], pa.binary())})

    dealt = texts.mapInArrow(cut, "row long, doc_id long, at int, start long, end long, stretch binary")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(dealt.repartition(parts, "row", "at").mapInArrow(align, FRAGMENTS), "fragments")


def _end_to_end(side: str) -> Column:
    return F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part[side])).alias(side)


def compose(fragments: DataFrame) -> DataFrame:
    """Whole texts from their fragments, ``BRANCHES`` neighbours at a time, until each has one."""
    last = fragments.agg(F.max("at")).first()[0] or 0
    while last:
        together = F.sort_array(F.collect_list(F.struct("at", "a", "b")))
        fragments = (fragments.withColumn("branch", F.floor(F.col("at") / BRANCHES).cast("int")).groupBy("row", "doc_id", "branch")
                     .agg(F.bool_and("sound").alias("sound"), together.alias("parts"))
                     .select("row", "doc_id", F.col("branch").alias("at"), "sound", _end_to_end("a"), _end_to_end("b")))
        last //= BRANCHES
    return fragments


def align_documents(docs: DataFrame, a_path: str, b_path: str, range_bytes: int = RANGE_BYTES, described: bool = False) -> DataFrame:
    """Each document's tokens of vocabularies A and B with the places where both end.

    ``a`` and ``b`` hold little-endian unsigned 32-bit integers: a token's id times
    two, plus one if a token of the other vocabulary ends at the same byte.
    :func:`token_groups` lists the groups. Strings of special tokens are plain text. Null
    and empty texts have no tokens, nor do texts that a vocabulary doesn't spell byte
    by byte after the added space. Repeated and null ids keep their rows; an empty
    table gives an empty result.

    ``described`` gives the same as :func:`describe_groups` of the result, in one pass.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text")

    def align(batches):
        aligned = _align_short(batches, a_path, b_path)
        return _describe(aligned) if described else aligned

    short = texts.where(size < range_bytes).mapInArrow(align, DESCRIBED if described else ALIGNED)
    whole = compose(_fragments(texts.where(size >= range_bytes), a_path, b_path, range_bytes))
    whole = whole.select("doc_id", *(F.when(F.col("sound"), F.col(c)).otherwise(F.lit(b"")).alias(c) for c in "ab"))
    return short.union(describe_groups(whole) if described else whole)


def token_groups(a: bytes, b: bytes) -> list[tuple[list[int], list[int]]]:
    """The groups of one document: ids of A and ids of B that cover the same bytes."""
    sides = []
    for tokens in (np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")):
        sides.append([part.tolist() for part in np.split(tokens >> 1, np.flatnonzero(tokens & 1) + 1)[:-1]])
    return list(zip(*sides, strict=True))


@lru_cache(maxsize=32)
def _numerals(n: int) -> list[bytes]:
    """Each id followed by each separator: within a side, after side A, after a group."""
    return [b"%d%c" % (i, separator) for i in range(n) for separator in b",|;"]


def groups_text(a: np.ndarray, b: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    if not len(a):
        return b""
    a_closes, b_closes = (a & 1).astype(np.int64), (b & 1).astype(np.int64)
    a_sizes, b_sizes = (np.diff(np.flatnonzero(c), prepend=-1) for c in (a_closes, b_closes))
    written = np.empty(len(a) + len(b), np.int64)
    # A token of A stands behind the earlier groups' tokens of B, one of B behind its own group's of A as well.
    written[np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = (a >> 1) * np.int64(3) + a_closes
    written[np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = (b >> 1) * np.int64(3) + 2 * b_closes
    names = _numerals(1 << int(written.max() // 3).bit_length())
    return b"".join(map(names.__getitem__, written.tolist()))[:-1]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for doc_id, a, b in zip(*(batch.column(c).slice(at, 256).to_pylist() for c in ("doc_id", "a", "b"))):
                a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
                links = (a[a & 1 == 1] >> 1).astype("<u8") << np.uint64(32) | (b[b & 1 == 1] >> 1)
                checksum = hashlib.sha256(groups_text(a, b)).hexdigest() if len(a) else ""
                rows.append((doc_id, len(a), len(b), len(links), checksum, links.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in DESCRIBED.split(", ")])


def describe_groups(aligned: DataFrame) -> DataFrame:
    """Per document its numbers of tokens and groups, a checksum of the groups, and its links.

    A link is a pair of tokens that end together; ``links`` holds them as unsigned
    64-bit integers, the id of A in the upper half. ``groups_sha256`` is empty for documents without tokens.
    """
    return aligned.mapInArrow(_describe, DESCRIBED)


def link_counts(described: DataFrame) -> DataFrame:
    """How many links hold each pair of ids: ``(pair, n)``.

    Of two tokens that end together, the shorter one's bytes end the longer one. The
    number of pairs is therefore bounded by the bytes of both vocabularies, whatever the corpus.
    """

    def count(batches):
        pairs, totals = np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                new = np.frombuffer(b"".join(batch.column("links").slice(at, 1024).to_pylist()), "<u8")
                new, n = np.unique(new, return_counts=True)
                merged, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                totals = np.bincount(place, np.concatenate([totals, n]), len(merged)).astype(np.int64)
                pairs = merged
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs.view(np.int64)), "n": pa.array(totals)})

    return described.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(described: DataFrame, counts: DataFrame) -> DataFrame:
    """Replaces ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often each link's pair is linked in the corpus;
    ``n_best`` counts links whose pair is the most frequent one of its id of B, ties included.
    """
    table = counts.toArrow()
    pairs, totals = table["pair"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, totals = pairs[order], totals[order]
    b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, totals)
    shared = described.sparkSession.sparkContext.broadcast((pairs, totals, totals == highest[b]))

    def score(batches):
        pairs, totals, best = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                links = part.column("links").to_pylist()
                place = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<i8"))
                ends = np.cumsum([0] + [len(v) // 8 for v in links])
                sums = [np.diff(np.concatenate([[0], np.cumsum(v[place], dtype=np.int64)])[ends]) for v in (best, totals)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(np.diff(ends)), *map(pa.array, sums)],
                                                 [*part.schema.names[:-1], "n_links", "n_best", "count_sum"])

    return described.mapInArrow(score, DESCRIBED.replace("links binary", "n_links long, n_best long, count_sum long"))
