"""Aligned tokens of two vocabularies against a plain computation per text; all rows are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from pricelens.llm import token_alignment
from pricelens.llm.token_alignment import align_documents, byte_ranges, describe_groups, link_counts, score_links, token_groups

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "Plain words, plain words.", "  two  spaces \n\n and\ta tab ", "déjà vu — 你好世界 🎉 x", "a ▁ mark is read as a space",
         "<|endoftext|> </s> <0x41>", "тест слова " * 30, "x" * 500, "wörd ünd " * 40 + " wide\x1c space", "Plain words, plain words.",
         "emoji 👩‍👩‍👧 in a row " * 20]


def plain_groups(text):
    """Groups of one text from decoded prefixes, without any tables."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(PATHS[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    letters = {c: bytes([b]) for c, b in token_alignment.byte_level_alphabet().items()}
    a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
    a_bytes = [b"".join(letters[c] for c in a_side.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        first = i, j
        i, j, x, y = i + 1, j + 1, len(a_bytes[i]), len(b_bytes[j])
        while x != y:
            if x < y:
                x, i = x + len(a_bytes[i]), i + 1
            else:
                y, j = y + len(b_bytes[j]), j + 1
        groups.append((a[first[0]:i], b[first[1]:j]))
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "", ""), (3, "again", "", "")],
                                 "doc_id long, text string, a string, links string")


@pytest.mark.parametrize("range_bytes", [token_alignment.RANGE_BYTES, 40])
def test_groups_and_corpus_counts(docs, range_bytes):
    rows = docs.collect()
    groups = {(r["doc_id"], r["text"]): plain_groups(r["text"]) for r in rows}
    aligned = align_documents(docs, *PATHS, range_bytes=range_bytes)
    found = defaultdict(list)
    for r in aligned.collect():
        found[r["doc_id"]].append(token_groups(r["a"], r["b"]))
    assert {k: sorted(v) for k, v in found.items()} == {
        k: sorted(g for (i, _), g in groups.items() if i == k) for k in {i for i, _ in groups}}

    described = align_documents(docs, *PATHS, range_bytes=range_bytes, described=True)
    assert sorted(map(str, described.collect())) == sorted(map(str, describe_groups(aligned).collect()))
    scored = {(r["doc_id"], r["n_a"]): r for r in score_links(described, link_counts(described)).collect()}
    pairs = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    best = defaultdict(int)
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    assert len(scored) == len(rows)
    for (doc_id, _), own in groups.items():
        row = scored[doc_id, sum(len(a) for a, _ in own)]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if own else "")
        assert (row["n_b"], row["n_groups"], row["n_links"]) == (sum(len(b) for _, b in own), len(own), len(own))
        assert row["count_sum"] == sum(pairs[a[-1], b[-1]] for a, b in own)
        assert row["n_best"] == sum(pairs[a[-1], b[-1]] == best[b[-1]] for a, b in own)


def test_ranges_cover_a_text_and_read_little_twice():
    text = (" " + "äb " * 50 + "y" * 300 + " end").encode()
    ranges = list(byte_ranges(text, size=40, shared=20))
    assert [r[0] for r in ranges[1:]] == [r[1] for r in ranges[:-1]] and ranges[0][0] == 0 and ranges[-1][1] == len(text)
    assert sum(stop - begin for *_, begin, stop in ranges) < len(text) + 20 * len(ranges)


def test_no_documents(docs):
    described = describe_groups(align_documents(docs.where("false"), *PATHS))
    assert score_links(described, link_counts(described)).collect() == []
