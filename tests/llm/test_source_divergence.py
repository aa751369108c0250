"""Divergence of sources against a plain computation over all terms; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pricelens.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, value string"


def plain_divergence(rows, min_docs, top_terms):
    terms = [(r[1] or "", r[2] or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[3] or "")))
             for r in rows]
    spread = defaultdict(Counter)
    for lang, _, own in terms:
        spread[lang].update(set(own))
    kept = {lang: sorted(t for t, n in c.items() if n >= min_docs) for lang, c in spread.items()}
    counts = defaultdict(Counter)
    for lang, source, own in terms:
        known = [t for t in own if t in set(kept[lang])]
        counts[lang, source].update(known)
        counts[lang, None].update(known)

    def share(group, term):
        vocabulary = kept[group[0]]
        return 1 + 10**9 * (counts[group][term] + 5) // (sum(counts[group].values()) + 5 * len(vocabulary))

    found = set()
    for lang, source in [g for g in counts if g[1] is not None]:
        others = [s for g, s in counts if g == lang and s not in (None, source)]
        pairs = [(o, sum(abs(share((lang, source), t) - share((lang, o), t)) for t in kept[lang])) for o in others]
        excess = [(t, share((lang, source), t) - share((lang, None), t)) for t in kept[lang] if counts[lang, source][t]]
        for part, items in (("pair", pairs), ("term", [e for e in excess if e[1] > 0])):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            found |= {(lang, source, part, item, value, n + 1) for n, (item, value) in enumerate(items) if part == "pair" or n < top_terms}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    some = ["the", "The", "straße", "ÉCOLE", "école", "x1y", "a_b", "слово", "𝒳𝒴", "don't"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(i, rng.choice(["en", "fr", "", None, "12"]), rng.choice(["web", "books", None, "a/b=c"]),
             " ".join(rng.choices(some, range(1, len(some) + 1), k=rng.randint(0, 30))), "clash", "clash") for i in range(300)]
    return rows + rows[:3] + [(None, "rare", "web", "the only one", "", ""), (900, "rare", "books", None, "", ""), (901, "lone", "web", "", "", "")]


@pytest.mark.parametrize("min_docs, top_terms", [(30, 50), (5, 3), (1000, 50)])
def test_same_as_plain_computation(spark, rows, min_docs, top_terms):
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs, top_terms).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(rows, min_docs, top_terms)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
