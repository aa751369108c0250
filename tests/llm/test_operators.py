"""Training-data operators against plain computations on small rows made up for the tests.

The rows hold nulls, empty texts, repeated rows and ids, a very long word, and
extra columns whose names clash with results.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import (byte_bpe, co_training, embedding_dedup, fertility, packing, personal_data, repeated_text,
                           shingle_join, token_files, warc)
from pricelens.llm.jobs import SPLIT_PATTERN

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_VOCABULARY = os.path.join(TOKENIZERS, "word_bpe_49k.json")
BYTE_RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


TEXTS = [None, "", " \n ", words(1, 200), words(1, 200), words(1, 199) + " end", "Hello,  World!\n\n it's  12 x\x1cy ",
         "x" * 30_000, words(2, 60) + "\n" + words(3, 50), words(4, 30) + " " + words(3, 50), words(5, 9)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def word_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(WORD_VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_all_ids_in_order(docs, nothing):
    rows = token_files.read_token_files(token_files.write_token_files(docs, WORD_VOCABULARY, end_id=1)).collect()
    start = 0
    for row, text in zip(sorted(rows, key=lambda r: r["start"]), ["no id", *TEXTS], strict=True):
        ids = word_ids(text) + [1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(nothing, WORD_VOCABULARY, end_id=1)).isEmpty()


def test_packed_pieces_rebuild_every_document(docs, nothing):
    pieces = packing.pack_documents(docs, WORD_VOCABULARY, end_id=2, longest=64).collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 64 and p["offset"] == 0 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert b"".join(p["tokens"] for p in own) == np.array(word_ids(text) + [2], "<u4").tobytes()
    assert packing.pack_documents(nothing, WORD_VOCABULARY, end_id=2).isEmpty()


def test_byte_ids_equal_the_library_and_decode_to_the_text(docs, nothing):
    import tiktoken

    plain = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(BYTE_RANKS), special_tokens={})
    rows = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(docs, BYTE_RANKS, SPLIT_PATTERN), BYTE_RANKS))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.encode_documents(nothing, BYTE_RANKS, SPLIT_PATTERN).isEmpty()


def test_byte_ids_shuffle_word_positions_once(docs, capsys):
    encoded = byte_bpe.encode_documents(docs, BYTE_RANKS, SPLIT_PATTERN)
    encoded.collect()
    encoded.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # Texts are cut into words once; both steps read that shuffle, and only ids are shuffled again.
    assert (plan.count("MapInArrow"), plan.count("ReusedExchange"), plan.count("- Exchange")) == (1, 1, 2)


def test_similar_documents_by_brute_force(spark, nothing):
    base = [words(i, 120).split() for i in range(4)]
    texts = [None, "", "one two", "One  two", "one two three"]
    for i in range(40):  # chains of edits, so that some copies are linked only through others
        text = list(base[i % 4])
        for j in range(i // 4):
            text[(17 * j + i) % 120] = f"edit{i}"
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(shingle_join.similar_documents(frame, words=3, threshold=90))
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert shingle_join.similar_documents(nothing).isEmpty()


def edited_copies(seed: int, copies: int, size: int, edits: int) -> list[list[int]]:
    """Number sequences that replace, insert and drop items of one base, each in up to ``edits`` places."""
    rng = random.Random(seed)
    out = []
    for _ in range(copies):
        text = list(range(size))
        for _ in range(rng.randint(1, edits)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = [1000 + rng.randrange(30)] * rng.randint(0, 1)
        out.append(text)
    return out


def jaccard_reaches(a: set, b: set, percent: int) -> bool:
    return 100 * len(a & b) >= percent * len(a | b)


def test_sets_apart_from_a_hub_meet_again_outside_it():
    rng = np.random.default_rng(3)
    names = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    checked = 0
    for seed in range(12):
        sets = [np.unique(names[text]) for text in edited_copies(seed, 40, 60, 9)]
        last = np.sort(names[rng.integers(0, 60, 20)])
        hub = sets[0]
        found = [shingle_join.tokens_outside(s, hub, last, 90) for s in sets]
        for a in range(1, len(sets)):
            for b in range(1, a):
                if (found[a][0] and found[b][0]) or not jaccard_reaches(set(sets[a].tolist()), set(sets[b].tolist()), 90):
                    continue
                both = [dict(zip(*found[i][1:])) for i in (a, b)]
                assert any(both[0][t] or both[1][t] for t in both[0].keys() & both[1].keys())
                checked += 1
    assert checked > 100


def test_large_groups_of_edited_copies_by_brute_force(spark):
    texts = [" ".join(map(str, t)) for t in edited_copies(1, 150, 110, 5) + edited_copies(2, 50, 40, 2)]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and jaccard_reaches(sets[a], sets[b], 90):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(shingle_join.similar_documents(frame, words=3, threshold=90))
    assert 5 < len(set(group)) < 195
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_entries_with_the_same_sets_are_compared_once(spark):
    members = {1: "ab", 2: "ab", 3: "ab", 4: "abc", 5: "bc", 6: "cd", 7: "a"}
    component = {"a": 1, "b": 2, "c": 3, "d": 3}
    rows = [(entry, ord(s), component[s], 0, True) for entry, sets in members.items() for s in sets]
    rows += [(8, ord(s), component[s], 0, s == "a") for s in "ab"] + [(9, ord(s), component[s], 0, False) for s in "ab"]
    entries = spark.createDataFrame(rows, "entry long, set_id long, component long, hubs long, leads boolean")
    left = {r["entry"] for r in shingle_join._open_entries(entries).collect()}
    # 6 is connected, 7 has one set, 9 has no leading token; in 8, other tokens lead than in 1.
    assert left == {1, 4, 5, 8}


def test_repeats_go_but_for_the_first(docs, nothing):
    rows = by_id(repeated_text.remove_repeats(docs, length=40))
    seen = {}
    for i, text in [(None, "no id"), *enumerate(TEXTS)]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 39):
            if seen.setdefault(data[at:at + 40], (i, at)) != (i, at):
                gone[at:at + 40] = True
        assert bytes(rows[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert rows[i]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert repeated_text.remove_repeats(nothing).isEmpty()


def test_repeats_far_into_a_long_text_are_found(spark):
    letters = np.random.default_rng(8).integers(97, 123, 34 << 20).astype(np.uint8).tobytes().decode()
    at = [1000, (1 << 20) - 150, (33 << 20) + 77]
    rows = [(0, letters)] + [(i, f"{i} " + letters[a:a + 300] + f" {i}") for i, a in enumerate(at, 1)]
    found = by_id(repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).drop("text", "kept"))
    assert [found[i]["n_removed"] for i in range(4)] == [0, 300, 300, 300]


def test_maximal_repeats_name_every_occurrence():
    found = list(repeated_text.maximal_repeats([b"-abcdefgh-", b"+abcdefgh+", b"*abcdef*"], 5))
    assert {(size, frozenset(places)) for size, places in found} == {
        (8, frozenset({(0, 1), (1, 1)})), (6, frozenset({(0, 1), (1, 1), (2, 1)}))}


def test_personal_data_spans_and_redaction(spark, nothing):
    # Made-up data: test card and account numbers, reserved domains and addresses.
    text = "é a@b.example, 10.0.0.1 and 300.1.1.1; card 4111 1111 1111 1111, 4111 1111 1111 1112; GB82WEST12345698765432; ssn 078-05-1120"
    rows = [(0, text), (1, None), (2, ""), (3, "078-05-1120"), (4, "+1 (555) 010-9999 x"), (5, "9" * 20_000), (6, "a." * 9_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("personal_data", docs_clash())
    found = by_id(personal_data.find_personal_data(frame))
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[0]["personal_data"]]
    assert spans == [("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("iban", "GB82WEST12345698765432"), ("social_security", "078-05-1120")]
    assert [len(found[i]["personal_data"]) for i in range(1, 7)] == [0, 0, 0, 1, 0, 0]
    redacted = by_id(personal_data.redact(frame.drop("personal_data")))
    assert redacted[4]["text"] == "[PHONE] x" and redacted[1]["text"] is None and "4111 1111 1111 1112" in redacted[0]["text"]
    assert personal_data.find_personal_data(nothing).isEmpty()


def test_account_numbers_end_before_the_capitals_and_digits_after_them(spark):
    # Made-up texts around published example numbers.
    texts = ["DE89370400440532013000 BIC COBADEFFXXX", "GB82WEST12345698765432 100 EUR", "IBAN GB82 WEST 1234 5698 7654 32 EUR 5",
             "REF AB12 DE89 3704 0044 0532 0130 00", "NO9386011117947", "DE89370400440532013001 BIC"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = by_id(personal_data.redact(frame))
    assert [redacted[i]["text"] for i in range(6)] == [
        "[IBAN] BIC COBADEFFXXX", "[IBAN] 100 EUR", "IBAN [IBAN] EUR 5", "REF AB12 [IBAN]", "[IBAN]", texts[5]]


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit("clash")


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 32))
    vectors[200:] = vectors[:100] + rng.normal(size=(100, 32)) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 32), (302, [float("nan")] * 32), (303, [None] * 32)]
    result = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([result[i]["n_links"] for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(result[i]["n_links"] == 0 and result[i]["kept"] for i in range(300, 304))
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def partners(vectors, cosines, rng):
    """Unit vectors at the given cosines to the given ones."""
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * aside


def test_vectors_just_above_the_least_cosine_link(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(5000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.concatenate([vectors, partners(vectors[:1000], rng.uniform(0.901, 0.95, 1000), rng)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    result = by_id(embedding_dedup.near_duplicate_vectors(frame).withColumnRenamed("vec_id", "doc_id"))
    assert np.mean([result[5000 + i]["component_id"] == i for i in range(1000)]) >= 0.95
    assert all(result[i]["n_links"] == 0 for i in range(1000, 5000))


@pytest.mark.parametrize("n_rows", [10**5, 10**7, 10**9])
def test_tables_bring_pairs_together_at_any_size(n_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    mean, rotation = embedding_dedup.learn_rotation(vectors[:4000])
    tables = embedding_dedup.choose_tables(vectors[4000:8000], mean, rotation, n_rows, 0.9)
    one, other = vectors[8000:], partners(vectors[8000:], np.full(4000, 0.9), rng)
    differ = ((one - mean) @ rotation > 0) != ((other - mean) @ rotation > 0)
    assert np.any([~differ[:, t].any(axis=1) for t in tables], axis=0).mean() >= 0.95


def test_archives_round_trip_and_salvage(spark):
    pages = [(3, "http://x.example/ a", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "u", "y" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    assert bytes(rows[1]["payload"]).decode() == "<p>é</p>" and rows[3]["payload_bytes"] == 9

    # Deliberately damaged archives.
    records = [warc.format_record(i, "u", f"page {i}".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(4)]
    for packed in ([zlib.compress(r, wbits=31) for r in records], records):
        broken = bytearray(b"".join(packed))
        at = len(packed[0]) + len(packed[1]) // 2
        broken[at:at + 20] = b"#" * 20
        found = list(warc.salvage(bytes(broken)))
        assert [r.get("page_id") for r in found] == [0, None, 2, 3]
        assert (found[1]["record_type"], found[1]["offset"], found[1]["length"]) == ("gap", len(packed[0]), len(packed[1]))


def test_fertility_counts_and_bands(spark, nothing):
    vocabulary = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    good = [(i, words(i, 80), "xx") for i in range(60)]
    odd = [(100, None, "xx"), (101, "a b\na b\n#$ c", None), (102, "same five words again now " * 20, "xx"), (103, "ж" * 3 + " ☃" * 100, "xx")]
    rows = by_id(fertility.judge_documents(spark.createDataFrame(good + odd, "doc_id long, text string, lang string"), vocabulary))
    assert sum(rows[i]["kept"] for i in range(60)) >= 58
    assert not any(rows[i]["kept"] for i in range(100, 104))
    assert (rows[101]["n_words"], rows[101]["n_symbols"], rows[101]["n_dup_lines"], rows[101]["word_chars"]) == (6, 2, 1, 7)
    assert rows[102]["n_repeat_words"] == 100
    assert fertility.judge_documents(nothing, vocabulary).isEmpty()


def test_fertility_judges_rare_languages_and_lengths(spark):
    good = [(i, words(i, 80), "xx") for i in range(60)]
    # Made-up junk: in a language of its own, far longer than the other texts, and short.
    junk = [(100, "☃ж " * 3 + " ".join(f"☃{chr(0x2600 + i)}" for i in range(80)), "yy"),
            (101, " ".join(f"☃{chr(0x2600 + i % 97)}{chr(0x2500 + i % 89)}" for i in range(3000)), "xx"),
            (102, " ".join("☃" + chr(0x2600 + i) for i in range(10)), "xx")]
    sound = [(200, words(200, 80), "yy"), (201, words(201, 3000), "xx"), (202, words(202, 11), "xx")]
    frame = spark.createDataFrame(good + junk + sound, "doc_id long, text string, lang string")
    rows = by_id(fertility.judge_documents(frame, os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    assert not any(rows[i]["base_failed"] for i in (100, 101, 102, 200, 201, 202))
    assert [rows[i]["kept"] for i in (100, 101, 102, 200, 201, 202)] == [False] * 3 + [True] * 3


def test_fertility_rejects_symbol_runs_after_most_words(spark):
    def marked(text):
        return " ".join(w + "%%%" * (i % 3 > 0) for i, w in enumerate(text.split()))

    good = [(i, words(i, 200), "xx") for i in range(100)]
    junk = [(100 + i, marked(words(300 + i, 200)), "xx") for i in range(5)]  # made-up junk
    frame = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    rows = by_id(fertility.judge_documents(frame, os.path.join(TOKENIZERS, "piece_bpe_32k.model")))
    assert not any(rows[i]["kept"] for i in range(100, 105))
    assert sum(rows[i]["kept"] for i in range(100)) >= 95


def test_classifier_on_held_out_documents(spark, nothing):
    def row(i):
        text = words(i, 60)
        return i, text if i % 3 else text.upper().replace(" ", "!! "), "en", f"s{i % 5}", len(text), "clash"

    frame = spark.createDataFrame([row(i) for i in range(600)] + [(None, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scored = [r for r in co_training.classify_quality(frame, labels).collect()]
    held = [r["kept"] == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] is not None and r["doc_id"] >= 200]
    assert np.mean(held) >= 0.95
    assert Counter(r["kept"] for r in scored if r["doc_id"] is None) == {False: 1}
    assert co_training.classify_quality(nothing, labels).isEmpty()
    unknown = co_training.classify_quality(frame, labels.where("quality = 1"))
    assert unknown.where("kept").count() == 600
