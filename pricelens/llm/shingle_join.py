"""Documents whose word-shingle sets are alike, joined by token-combination prefixes.

Shingles are the tokens. Two sets with a Jaccard similarity of at least ``t``
differ in few tokens, so in a common order of all tokens they must share some
among the first ones. How many first tokens are needed depends on what is
indexed: a token alone costs one, and a class of tokens indexed in pairs costs
one more than it proves. Prefixes are extended until they prove a common entry.

* Tokens found in one document only are never indexed; each uses up one of the
  differences a set may have, and most unrelated documents end there.
* Other tokens form ``CLASSES`` classes by hash and are indexed in pairs of one
  class, which chance rarely repeats. Very frequent tokens stand last in the
  order, so a passage that many documents share hardly ever enters a prefix.
* Sets too small for pairs are indexed by single tokens, and sets near that
  limit both ways.

Every entry's documents are compared with one of them, its hub. Documents that
this leaves apart can only be alike if they also share a token that the hub
lacks, so these tokens extend their prefixes and form narrower entries, which get
hubs of their own. Large groups of near copies thus don't produce all their pairs.
What two such rounds leave of an entry is compared in blocks, which return links between components only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from . import sketch
from .components import components
from .hashing import mix, shingle_sets
from .storage import batches_of, materialise
from .word_encoding import batch_rows, text_groups

#: Classes of tokens that are indexed in pairs.
CLASSES = 64
#: Tokens placed last in the order: the most frequent ones, at most so many.
FREQUENT_TOKENS = 100_000
#: Rounds of hubs and narrower entries, and sets of a block when the rest is compared in full.
HUB_ROUNDS, BLOCK_SETS = 2, 512
#: Sets or texts that a worker reads at once, and characters of text that it hashes in one go.
SETS_AT_ONCE, HASHED_CHARS = 256, 250_000

PROFILES = "doc_id long, n_shingles long, set_id long, shingles binary"


def allowed_differences(n: int, threshold: int) -> int:
    """Tokens that a set of ``n`` may have outside any partner, at a similarity of ``threshold`` percent."""
    return n - -(-n * threshold // 100)


def prefix_entries(tokens: np.ndarray, differences: int, pairs: bool) -> list[int]:
    """Index entries of one ordered set, of which any partner within ``differences`` shares one."""
    if not pairs:
        return mix(tokens[:differences + 1]).view(np.int64).tolist()
    classes = (tokens % np.uint64(CLASSES)).tolist()
    members: dict[int, list[int]] = {}
    proved = 0
    for token, kind in zip(tokens.tolist(), classes):
        own = members.setdefault(kind, [])
        proved += bool(own)
        own.append(token)
        if proved > differences:
            break
    found = [pair for own in members.values() for pair in combinations(own, 2)]
    if not found:
        return []
    both = np.array(found, np.uint64)
    both.sort(axis=1)
    return mix(both[:, 0] * np.uint64(0x9FB21C651E98DF25) + both[:, 1]).view(np.int64).tolist()


def _profiles(docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Every document's set size, and the sets of those that can have a partner."""

    def sets_of(batches):
        for group in text_groups(batch_rows(batches, "doc_id", "text"), HASHED_CHARS):
            yield group, shingle_sets([(t or "").encode("utf-8") for _, t in group], words)

    def tokens(batches):
        for _, sets in sets_of(batches):
            yield np.concatenate(sets)

    def profile(batches):
        [bits] = sketch.load(path)
        for group, sets in sets_of(batches):
            recurs = np.split(sketch.recurs(bits, np.concatenate(sets)), np.cumsum([len(s) for s in sets])[:-1])
            rows = []
            for (doc_id, _), own, again in zip(group, sets, recurs):
                alone = len(own) - int(again.sum())
                if len(own) and alone <= allowed_differences(len(own), threshold):
                    rows.append((doc_id, len(own), int(mix(own * np.uint64(3)).sum().view(np.int64)), own.tobytes()))
                else:
                    rows.append((doc_id, len(own), None, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "n_shingles", "set_id", "shingles"])

    with batches_of(docs.sparkSession, SETS_AT_ONCE):
        path = sketch.recurring(docs, tokens)
        return materialise(docs.mapInArrow(profile, PROFILES).withColumn("row", F.monotonically_increasing_id()), "profiles")


def _frequent(sets: DataFrame) -> np.ndarray:
    """The most frequent tokens, by counts of those that recur within a task."""

    def tally(batches):
        held, n = [], 0
        for batch in batches:
            for value in batch.column("shingles").to_pylist():
                held.append(np.frombuffer(value, np.uint64))
                n += len(held[-1])
                if n > 2_000_000:
                    yield _counts(held)
                    held, n = [], 0
        if held:
            yield _counts(held)

    counted = sets.select("shingles").mapInArrow(tally, "token long, n long")
    top = counted.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS)
    return np.sort(np.array([r[0] for r in top.collect()], np.int64).view(np.uint64))


def _counts(held: list[np.ndarray]) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    often = counts >= 8
    return pa.RecordBatch.from_pydict({"token": pa.array(values[often].view(np.int64)),
                                       "n": pa.array(counts[often].astype(np.int64))})


def _frequent_last(tokens: np.ndarray, last: np.ndarray) -> np.ndarray:
    if not len(last):
        return tokens
    often = last[np.minimum(np.searchsorted(last, tokens), len(last) - 1)] == tokens
    return np.concatenate([tokens[~often], tokens[often]])


def _entries(sets: DataFrame, threshold: int, frequent: np.ndarray) -> DataFrame:
    """Distinct rows ``(entry, set_id)`` of the index."""
    small = math.ceil(CLASSES * 10_000 / threshold ** 2) + 1
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def index(batches):
        last = shared.value
        for batch in batches:
            entries, owners = [], []
            for set_id, size, value in zip(*(batch.column(c).to_pylist() for c in ("set_id", "n_shingles", "shingles"))):
                tokens = np.frombuffer(value, np.uint64)
                tokens = _frequent_last(tokens, last)
                differences = allowed_differences(size, threshold)
                own = prefix_entries(tokens, differences, False) if size <= small else []
                if size * 100 >= small * threshold:
                    own = own + prefix_entries(tokens, differences, True)
                entries.append(np.unique(np.array(own, np.int64)))
                owners.append(np.full(len(entries[-1]), set_id, np.int64))
            if entries:
                yield pa.RecordBatch.from_pydict({"entry": np.concatenate(entries), "set_id": np.concatenate(owners)})

    return sets.select("set_id", "n_shingles", "shingles").mapInArrow(index, "entry long, set_id long")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` with the tokens ``x`` and ``y`` of both."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b")


def _similar(common: int, n: int, m: int, threshold: int) -> bool:
    return 100 * common >= threshold * (n + m - common)


def tokens_outside(own: np.ndarray, hub: np.ndarray, last: np.ndarray, threshold: int) -> tuple[bool, list, list[bool]]:
    """Whether a set is similar to ``hub``, its further tokens for the index, and which of them lead.

    What two similar sets share lies either within the hub or partly outside it.
    In the second case both have a common token among their first ones outside
    the hub. In the first case, one is similar to the hub or both are smaller than
    it: a partner as large as the hub has no more in common with a set than the hub.
    Such sets get the token None, which leads for those smaller than the hub.

    Of two similar sets, the smaller one needs the shorter prefix. Its tokens lead;
    an entry without a leading token proves nothing.
    """
    inside = np.isin(own, hub, assume_unique=True)
    common = int(inside.sum())
    similar = _similar(common, len(own), len(hub), threshold)
    largest_partner = (100 + threshold) * common // threshold - len(own)
    within = 100 * largest_partner >= threshold * len(own) and (not similar or len(own) < len(hub))
    rest = _frequent_last(own[~inside], last)[:allowed_differences(len(own), threshold) + 1].view(np.int64).tolist()
    leading = len(own) + 1 - -(-2 * threshold * len(own) // (100 + threshold))
    leads = [n < leading for n in range(len(rest))]
    return (similar, rest + [None], leads + [len(own) < len(hub)]) if within else (similar, rest, leads)


def _compared(pairs: DataFrame, sets: DataFrame, threshold: int, frequent: np.ndarray) -> DataFrame:
    """Each set ``a`` against its entry's hub ``b``."""
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens_outside(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), shared.value, threshold)
                     for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array([f[0] for f in found], pa.bool_()),
                 pa.array([f[1] for f in found], pa.list_(pa.int64())),
                 pa.array([f[2] for f in found], pa.list_(pa.bool_()))], ["a", "b", "similar", "token", "leads"])

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long, similar boolean, token array<long>, leads array<boolean>")


def _open_entries(entries: DataFrame) -> DataFrame:
    """Entries whose sets are not all connected yet, with their size ``n`` and each set's number of neighbours.

    Near copies share hundreds of entries. Of those that hold the same sets, one
    is kept: it leads to the same comparisons as the others. The kept ones are
    written first, so that Spark knows their size when it joins them.
    """
    members = entries.groupBy("entry").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id", "leads")).alias("x"),
                                           F.bit_xor(F.xxhash64("leads", "set_id")).alias("y")).where("n > 1")
    kept = materialise(members.groupBy("n", "x", "y").agg(F.min("entry").alias("entry")).select("entry", "n"), "kept-entries")
    held = entries.join(kept, "entry")
    apart = held.groupBy("entry").agg(F.min("component").alias("l"), F.max("component").alias("h"), F.bool_or("leads").alias("led"))
    still = held.join(apart.where("l != h AND led"), "entry", "left_semi")
    return still.join(still.groupBy("set_id").agg(F.sum("n").alias("neighbours")), "set_id")


def _renamed(frame: DataFrame, merged: DataFrame) -> DataFrame:
    """``frame`` with components that have been merged under their new names."""
    names = merged.select(F.col("node").alias("component"), F.col("component").alias("name"))
    return frame.join(names, "component", "left").withColumn("component", F.coalesce("name", "component")).drop("name")


def linked_labels(sets: list[np.ndarray], labels: np.ndarray, sides: np.ndarray, leads: np.ndarray, threshold: int) -> np.ndarray:
    """Labels of sets after giving those of similar sets the smallest one; sets of equal labels aren't compared.

    Where ``sides`` has both values, only sets of different sides are.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    labels, two_sides = labels.copy(), sides.any() and not sides.all()
    for i in range(len(sets)):
        open_sets = (labels != labels[i]) & (leads | leads[i])
        if two_sides:
            open_sets &= sides != sides[i]
        if open_sets.any():
            held = np.zeros(len(names), np.int64)
            held[tokens[starts[i]:starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(held[tokens], starts)
            alike = open_sets & (100 * common >= threshold * (sizes + sizes[i] - common))
            if alike.any():
                together = np.isin(labels, np.append(labels[alike], labels[i]))
                labels[together] = labels[together].min()
    return labels


def _links_within(still: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links between components ``a`` and ``b`` of what is left of each entry, by comparing it block by block.

    Many entries overlap around the same set. Those are compared as one, so that
    their sets are sent once; this leaves out no pair that shares an entry. A set goes to each pair of blocks that its own block is part of, and comes back
    with at most one link from each.
    """
    hubs = still.groupBy("entry").agg(F.max(F.struct("neighbours", "set_id")).getField("set_id").alias("hub"))
    around = materialise(still.join(hubs, "entry").groupBy(F.col("hub").alias("entry"), "set_id").agg(
        F.min("component").alias("component"), F.bool_or("leads").alias("leads")), "around-hubs")
    sized = around.join(around.groupBy("entry").agg(F.count("*").alias("n")), "entry")
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    dealt = (sized.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("entry", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     "component", "leads", "set_id").join(sets.select("set_id", "shingles"), "set_id"))

    def link(table: pa.Table) -> pa.Table:
        components = table["component"].to_numpy()
        labels = linked_labels([np.frombuffer(v.as_py(), np.uint64) for v in table["shingles"]], components,
                               table["block"].to_numpy() != table["low"].to_numpy(), table["leads"].to_numpy(), threshold)
        changed = labels != components
        return pa.table([pa.array(components[changed]), pa.array(labels[changed])], ["a", "b"])

    return dealt.groupBy("entry", "low", "high").applyInArrow(link, "a long, b long")


def _links(sets: DataFrame, threshold: int) -> DataFrame:
    """Each set's component: sets that chains of similar sets connect have the same one.

    Rounds of hubs connect large groups of near copies and part most other entries.
    Only links between components are followed up, so later rounds are small.
    """
    with batches_of(sets.sparkSession, SETS_AT_ONCE):
        frequent = _frequent(sets)
        entries = materialise(_entries(sets, threshold, frequent), "entries").withColumns(
            {"component": F.col("set_id"), "hubs": F.lit(0).cast("long"), "leads": F.lit(True)})
        groups = sets.select("set_id", F.col("set_id").alias("component"))
        for turn in range(HUB_ROUNDS + 1):
            still = materialise(_open_entries(entries), "open-entries")
            if still.isEmpty():
                return groups
            if turn == HUB_ROUNDS:
                return _renamed(groups, components(_links_within(still, sets, threshold)))
            hubs = still.groupBy("entry").agg(F.max(F.struct("neighbours", "set_id", "component")).alias("hub")).select(
                "entry", F.col("hub.set_id").alias("b"), F.col("hub.component").alias("hub_component"))
            around = still.join(hubs, "entry").where("set_id != b").select(
                F.col("set_id").alias("a"), "b", "component", "hub_component", "hubs").distinct()
            compared = materialise(_compared(around.select("a", "b").distinct(), sets, threshold, frequent), "compared")
            met = around.join(compared, ["a", "b"])
            links = met.where("similar AND component != hub_component").select(F.col("component").alias("a"), F.col("hub_component").alias("b"))
            # Sets of one entry meet again only where they share something that this hub doesn't explain.
            seen = F.col("hubs").bitwiseXOR(F.xxhash64("b"))
            further = met.select(F.col("a").alias("set_id"), "component", seen.alias("hubs"), F.inline(F.arrays_zip("token", "leads")))
            entries = further.groupBy(F.xxhash64("hubs", F.coalesce("token", F.lit(0))).alias("entry"), "set_id", "component", "hubs").agg(
                F.bool_or("leads").alias("leads"))
            merged = components(links)
            groups, entries = materialise(_renamed(groups, merged), "groups"), materialise(_renamed(entries, merged), "entries")


def similar_documents(docs: DataFrame, words: int = 5, threshold: int = 80) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of distinct
    ``words``-word shingles is at least ``threshold`` percent; ``component_id`` is
    the smallest ``doc_id`` that links reach. A null or empty text, or one
    without words, has an empty set and links with nothing. Rows with a null
    ``doc_id`` take part and are named by the others of their group. An empty
    table gives an empty result.
    """
    profiles = _profiles(docs.select("doc_id", "text"), words, threshold)
    candidates = profiles.where("set_id IS NOT NULL")
    # Equal sets are one node, named by a hash of the set. The choice is written first, so that Spark knows its size when it joins it.
    chosen = materialise(candidates.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row")), "chosen")
    sets = materialise(candidates.select("row", "n_shingles", "shingles").join(chosen, "row").drop("row"), "sets")
    groups = _links(sets, threshold)
    named = sets.select("set_id", "doc_id").join(groups, "set_id")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = named.join(names, "component").select("set_id", "component_id")
    return profiles.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
