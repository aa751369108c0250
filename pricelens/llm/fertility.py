"""Quality rules from how well public vocabularies fit a text.

Prose in a language that a vocabulary knows takes few tokens, few of them single
bytes, and uses them evenly. Each language's own documents set the bands of what
is usual there; texts far outside are rejected. Where a language has few documents
of a length, those of neighbouring lengths, of the language or of the table do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .hashing import mix, word_hashes
from .storage import materialise
from .word_encoding import REMEMBERED_WORDS, batch_rows, text_groups

SYMBOLS = b"#*$%&|<>"
#: Measures of every document's tokens.
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: How far outside the quartiles a value may lie, in distances from them to the median; 3 is the usual 1.5 interquartile ranges.
REACH = 3.0
#: Documents from which bands are taken, unless the whole table has fewer.
LEAST_DOCUMENTS = 30
#: Tokens from which a text's entropy is compared; shorter ones have evenness and symbols judged instead.
LEAST_TOKENS = 50

MEASURED = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double")


class PieceVocabulary:
    """Ids of words from a ``sentencepiece`` file with byte fallback, remembered between texts."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.get_piece_size())])
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: list[list[bytes]]) -> list[np.ndarray]:
        """Ids of each text's words, one after another."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set().union(*words).difference(known))
        if new:
            encoded = self._model.encode([w.decode("utf-8") for w in new], num_threads=1)
            known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in encoded)))
        return [np.frombuffer(b"".join(map(known.__getitem__, ws)), "<u4") for ws in words]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that stand twice or more in the text, the first included."""
    n = len(hashes) - size + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = mix(windows * np.uint64(31) + hashes[i:n + i])
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    marks = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    np.add.at(marks, at, 1)
    np.add.at(marks, at + size, -1)
    return int((np.cumsum(marks) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]  # strips the white space between words
    return len(lines) - len(set(lines))


def _measured(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    def measure(batches):
        vocabulary = _vocabulary(vocabulary_path)
        for group in text_groups(batch_rows(batches, "doc_id", "lang", "text")):
            texts = [(t or "").encode("utf-8") for *_, t in group]
            words = [t.split() for t in texts]
            hashes, owners = word_hashes(texts, fold_case=False)
            hashes = np.split(hashes, np.searchsorted(owners, np.arange(1, len(texts))))
            rows = []
            for (doc_id, lang, _), text, ws, own, ids in zip(group, texts, words, hashes, vocabulary.ids(words)):
                joined = b"".join(ws)
                chars = len(joined.decode("utf-8"))
                counts = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
                entropy = float(-(counts * np.log2(counts)).sum()) if len(ids) else None
                rows.append((doc_id, lang, len(ws), chars, sum(map(joined.count, [bytes([s]) for s in SYMBOLS])),
                             repeated_lines(text), repeated_words(own), len(ids), chars / len(ids) if len(ids) else None,
                             float(vocabulary.is_byte[ids].mean()) if len(ids) else None,
                             entropy))
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 6, *[pa.float64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in MEASURED.split(", ")])

    return materialise(docs.select("doc_id", "lang", "text").mapInArrow(measure, MEASURED), "fertility")


def _bands(passing: DataFrame, points: dict[str, Column]) -> DataFrame:
    """Quartiles for every ``language`` and ``length_class`` in ``passing``, from the closest group with enough documents.

    ``level`` tells the group: 0 the language and length, 1 neighbouring lengths
    too, 2 the language, 3 all documents.
    """
    def group(level: int, language: Column, length_class: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), language.alias("language"), length_class.cast("int").alias("length_class"))

    language, length_class, every = F.col("language"), F.col("length_class"), F.lit(-1)
    wide = [group(2, language, every), group(3, F.lit(""), every)]
    member_of = [group(0, language, length_class), *(group(1, language, length_class + i) for i in (-1, 0, 1)), *wide]
    groups = materialise(passing.select(F.explode(F.array(*member_of)).alias("group"), *(c.alias(m) for m, c in points.items()))
                         .groupBy("group").agg(F.count("*").alias("n_documents"), *(
                             F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_points") for m in points)), "bands")
    choices = [group(0, language, length_class), group(1, language, length_class), *wide]
    return (groups.where("group.level = 0").select("group.language", "group.length_class")
            .withColumn("group", F.explode(F.array(*choices))).join(groups, "group")
            .where((F.col("n_documents") >= LEAST_DOCUMENTS) | (F.col("group.level") == 3))
            .groupBy("language", "length_class")
            .agg(F.min_by(F.struct("group.level", *(f"{m}_points" for m in points)), "group.level").alias("band")))


def judge_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Word counts, vocabulary measures and the verdict ``kept`` of every document.

    ``base_failed`` marks texts under ten words or with over 20 % of their words
    in repeated five-word windows. Of the others, a text is kept if each measure
    lies in the band of its language and length (by powers of two, since entropy
    grows with length). Bands come from all documents that pass the base rules,
    and end ``REACH`` times as far beyond each quartile as that is from the
    median. With under ``LEAST_DOCUMENTS`` documents of a language and length, the
    band is that of neighbouring lengths too, then of the language, then of all
    documents, the last two without entropy. Texts of under ``LEAST_TOKENS``
    tokens are allowed for chance in their few tokens; instead of their entropy,
    its share of the most possible and the share of symbols are judged. A null
    language is one of its own. Null texts have no words and fail.
    """
    n_tokens = F.greatest("n_tokens", F.lit(1))
    measured = _measured(docs, vocabulary_path).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    language, length_class = F.coalesce("lang", F.lit("")), F.floor(F.log2(n_tokens)).cast("int")
    points = {m: F.col(m) for m in MEASURES} | {
        "evenness": F.col("token_entropy") / F.log2(F.greatest("n_tokens", F.lit(2))),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1))}
    bands = _bands(measured.where("NOT base_failed").withColumns({"language": language, "length_class": length_class}), points)

    short = F.col("n_tokens") < LEAST_TOKENS

    def edges(m: str, chance: Column | float = 0.0) -> tuple[Column, Column]:
        low, middle, high = (F.col("band")[f"{m}_points"][i] for i in range(3))
        slack = F.lit(0.01) * middle + 0.005 + F.when(short, chance).otherwise(0.0)  # where documents hardly differ
        return low - REACH * (middle - low) - slack, high + REACH * (high - middle) + slack

    usual_length = F.col("band")["chars_per_token_points"][1]
    inside = (points["chars_per_token"].between(*edges("chars_per_token", usual_length / F.sqrt(n_tokens)))
              & points["byte_share"].between(*edges("byte_share", 1 / n_tokens))
              & F.when(short, (points["evenness"] >= edges("evenness")[0])
                       & (points["symbol_share"] <= edges("symbol_share", 1 / n_tokens)[1]))
              .otherwise((F.col("band")["level"] >= 2) | points["token_entropy"].between(*edges("token_entropy"))))
    judged = measured.join(bands, (language == F.col("language")) & (length_class == F.col("length_class")), "left")
    return judged.withColumn("kept", F.coalesce(~F.col("base_failed") & inside, F.lit(False))).drop(
        "language", "length_class", "band")
