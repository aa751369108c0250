"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, as a table of the
same columns, and its decisions hold for all later ones. Only the last stage
returns something else: the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.llm import co_training, packing, personal_data, repeated_text, shingle_join
from pricelens.llm.storage import batches_of, materialise

#: Texts that a worker reads at once.
TEXTS_AT_ONCE = 512


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier takes for good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    with batches_of(spark, TEXTS_AT_ONCE):
        return materialise(co_training.classify_quality(docs, labels).where("kept").select(*docs.columns), "good-quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 % of five-word shingles in common, the one with the smallest id.

    Rows that repeat an id are one document; rows without an id stay.
    """
    groups = shingle_join.similar_documents(docs, words=5, threshold=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that occur earlier; documents of which nothing is left go."""
    with batches_of(spark, TEXTS_AT_ONCE):
        cut = repeated_text.remove_repeats(docs, length=100)
    # A repeat may end inside a character, whose other bytes go too.
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = F.col("n_removed") > 0
    return (cut.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
            .where(~changed | (F.trim("text") != "")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", remove_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
