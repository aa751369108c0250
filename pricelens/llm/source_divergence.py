"""How the words of a corpus's sources differ, language by language.

``CountVectorizer`` finds a language's vocabulary, all terms in at least so many of
its documents, and turns documents into sparse vectors of exact counts. Summed per
source they give smoothed term shares, in whole numbers. Sources are compared
block by block of the vocabulary, each task holding all sources' shares of some terms.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from .storage import materialise, shared_folder

#: What parts terms: all ASCII characters but letters. Splitting takes a fraction of the time of finding every term.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Added to every count, and the whole that shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Shares, of all sources for some terms, that a task compares in one go.
CELLS = 1 << 16


def _terms(docs: DataFrame) -> DataFrame:
    """Terms per document, in folders by language; each document also holds the term ''."""
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text"))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    terms = docs.select(lang.alias("lang"), source.alias("source"), F.array_remove(F.split(lower, BETWEEN), "").alias("terms"))
    # Folder names can't tell an empty language from a missing one, and would turn digits into numbers.
    keyed = terms.withColumns({"terms": F.array_append("terms", F.lit("")), "folder": F.concat(F.lit("lang-"), F.hex("lang"))})
    path = shared_folder(docs.sparkSession, "terms")
    keyed.write.option("compression", "zstd").partitionBy("folder").parquet(path)
    return docs.sparkSession.read.schema(keyed.schema).parquet(path)


def _source_counts(terms: DataFrame, min_docs: int) -> DataFrame:
    """Counts ``(source, term, n)`` of one language's kept terms.

    The term '' is in every document, so that the vocabulary is never empty.
    """
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=(1 << 31) - 1).fit(terms)
    names = terms.sparkSession.createDataFrame(list(enumerate(model.vocabulary)), "place int, term string")
    vector = F.unwrap_udt("counts")
    entries = model.transform(terms).select("source", F.inline(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))))
    sums = entries.groupBy("source", "place").agg(F.sum(F.col("n").cast("long")).alias("n"))
    return sums.join(names, "place").where("term != ''").select("source", "term", "n")


def term_counts(docs: DataFrame, min_docs: int = 30) -> tuple[DataFrame, DataFrame]:
    """Counts ``(lang, source, term, n)`` of all kept terms, and all groups ``(lang, source)``."""
    terms = _terms(docs)
    groups = materialise(terms.groupBy("lang", "source", "folder").agg(F.count("*").alias("docs")), "sources")
    counts = groups.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n")).where("false")
    # With fewer documents a language has no kept term.
    for row in groups.groupBy("lang", "folder").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).collect():
        own = _source_counts(terms.where(F.col("folder") == row["folder"]), min_docs)
        counts = counts.union(own.select(F.lit(row["lang"]).alias("lang"), "source", "term", "n"))
    return materialise(counts, "term-counts"), groups.select("lang", "source")


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share in billionths, from 1 on, without rounding errors at any size."""
    part = F.lit(WHOLE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", part, (total + SMOOTHING * kept).cast("decimal(20,0)"))


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Total difference ``value`` of each two sources ``a`` < ``b`` of a language, over all its kept terms."""
    cells = F.count("*").over(Window.partitionBy("lang")) * F.col("kept")
    groups = materialise(groups.withColumn("blocks", F.greatest(F.ceil(cells / CELLS), F.lit(1))), "blocks")
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    blocks = shares.join(groups.select("lang", "source", "blocks"), ["lang", "source"]).select(
        "lang", block.alias("block"), "source", "term", "share").union(
        groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)), "source", F.lit(None).cast("string"), "absent"))

    def compare(table: pa.Table) -> pa.Table:
        """A row without a term holds a source's share of terms that it lacks."""
        source, names = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
        owner, sources = source.indices.to_numpy(), source.dictionary
        share, absent = table["share"].to_numpy(), names.indices.is_null().to_numpy(zero_copy_only=False)
        base = np.zeros(len(sources), np.int64)
        base[owner[absent]] = share[absent]
        term = names.indices.fill_null(-1).to_numpy()
        sums = np.zeros((len(sources), len(sources)), np.int64)
        cells = np.repeat(base[:, None], len(names.dictionary), axis=1)
        cells[owner[~absent], term[~absent]] = share[~absent]
        for i in range(len(sources)):
            sums[i] = np.abs(cells - cells[i]).sum(axis=1)
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pa.table([pa.array([table["lang"][0].as_py()] * len(a), pa.string()), sources.take(pa.array(a)), sources.take(pa.array(b)),
                         pa.array(sums[a, b])], ["lang", "source", "item", "value"])

    return blocks.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """For each source of each language, how far the others are from it and which terms it overuses.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case. A language keeps those in at least ``min_docs`` of its documents. A
    term's share in a source is ``1 + floor(10**9 * (count + 5) / (total + 5 * kept))``.
    Rows of part ``pair`` hold the summed absolute difference of all shares
    between ``source`` and the source ``item``; rows of part ``term`` hold how much more of
    a term the source has than its whole language, for the ``top_terms`` highest. ``rank``
    goes by falling ``value``, then by ``item``.

    Null texts, languages and sources count as empty. A language without kept
    terms has differences of 0. Ids play no part, so repeated rows count as
    often as they come. An empty table gives an empty result.
    """
    counts, groups = term_counts(docs, min_docs)
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sized = groups.join(kept, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["kept", "total"])
    sized = materialise(sized.withColumn("absent", F.when(F.col("kept") > 0, share(zero, F.col("total"), F.col("kept"))).otherwise(zero)), "sizes")
    shares = counts.join(sized, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    pairs = _pair_sums(shares, sized).withColumn("part", F.lit("pair"))

    whole = sized.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")).join(whole, "lang")
    excess = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = shares.join(overall, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.select(*columns, rank).union(
        terms.withColumn("part", F.lit("term")).select(*columns, rank).where(F.col("rank") <= top_terms))
