"""The operators applied to the corpus tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (byte_bpe, co_training, embedding_dedup, fertility, packing, personal_data, repeated_text, shingle_join, source_divergence,
               token_alignment, token_files, top_products, warc)
from .storage import materialise

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens, with their checksums."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks, SPLIT_PATTERN)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's archive record, read back from the archives it was written to."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives, payloads=False).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 90 % of three-word shingles in common."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), words=3, threshold=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occur earlier are removed."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(documents, length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    counts = [personal_data.span_count(spans, kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(spans).alias("spans"))


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether the vocabulary rules keep it."""
    judged = fertility.judge_documents(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_tokens", *fertility.MEASURES)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near duplicates at a cosine of 0.9 and the one vector kept of each group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.9)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality and whether it is kept."""
    scored = co_training.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "quality", "kept")


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    described = materialise(token_alignment.align_documents(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), described=True), "aligned")
    return token_alignment.score_links(described, token_alignment.link_counts(described)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart and which terms each overuses."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"), min_docs=30, top_terms=50)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return top_products.highest_inner_products(_table(spark, folder, "embeddings"), every=20, k=20)
