"""Distances between sources against a plain count over made-up texts."""

import random
import re
from collections import Counter, defaultdict

from panelflow.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, rank int"


def share(n, total, terms):
    return 1 + 10**9 * (n + 1) // (total + terms)


def brute(rows, top):
    documents, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    result = set()
    for lang, held in documents.items():
        kept = [t for t, n in held.items() if n >= 3]
        sources = {s: c for (own, s), c in used.items() if own == lang}
        sources = {s: {t: c[t] for t in kept} for s, c in sources.items()}
        whole = {t: sum(c[t] for c in sources.values()) for t in kept}
        p = {s: {t: share(n, sum(c.values()), len(kept)) for t, n in c.items()} for s, c in sources.items()}
        q = {t: share(n, sum(whole.values()), len(kept)) for t, n in whole.items()}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                result |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked) if part == "pair" or k < top}
    return result


def test_distances_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    stems = ["a", "ab", "abc", "abcd", "abcde", "abcdefghijklmnopq", "abcdefghijklmnopqr", "é", "éa", "漢字" * 30, "漢字" * 30 + "x", "Zeta"]
    rows = [(" ".join(rng.choice(stems) + rng.choice(["", "", "q", "qu"]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "fr", None]), rng.choice(["news", "web", "", None, "books"]), 1) for _ in range(80)]
    rows += [(None, "en", "silent", 1), ("", "xx", "alone", 1), ("12 34", "xx", "digits", 1), ("word " * 3000, "de", "long", 1)]
    # Short slices, so that counts of several slices are put together.
    monkeypatch.setattr(divergence, "SLICE_BYTES", 500)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in divergence.source_divergence(docs, top=5).collect()} == brute(rows, 5)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_shares_stay_exact_for_huge_counts():
    counts = [[1, 10**15 - 1, 123_456_789_012_345]]
    got = divergence.per_billion(divergence.np.array(counts), divergence.np.array([10**15]))
    assert got.tolist() == [[1 + 10**9 * n // 10**15 for n in counts[0]]]
