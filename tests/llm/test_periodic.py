"""Periodic runs against a search over all periods."""

import random

import pytest

from panelflow.llm import periodic


def brute(words, least_words, least_periods):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        k = period
        while k < len(words):
            end = k
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[k - period:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > k and len(run) >= max(least_words, least_periods * period) and not smaller:
                found.add((k - period, len(run), period))
            k = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randint(0, 40))]
    if words and rng.random() < 0.7:
        a, period = rng.randrange(len(words)), rng.randint(1, 12)
        words = words[:a] + words[a:a + period] * rng.randint(1, 8) + [rng.choice("abc") for _ in range(rng.randint(0, 6))]
    return words


def test_automaton_finds_all_runs():
    rng = random.Random(1)
    for _ in range(500):
        words = looping(rng)
        assert sorted(periodic.runs([ord(w) for w in words]), key=lambda r: (r[0], r[2])) == brute(words, 0, 2)


@pytest.mark.parametrize("least_words,least_periods", [(24, 3), (8, 2)])
def test_documents_equal_brute_force(spark, least_words, least_periods):
    rng = random.Random(4)
    texts = [looping(rng) for _ in range(300)] + [["x"] * 5000, ["one"], []]
    rows = [(k % 290, rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\t", " \r\n "]) for w in words), "extra") for k, words in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (999, None, "extra")], "doc_id bigint, text string, runs string")
    expected = [(999, [], "")]
    for (doc_id, _, _), words in zip(rows, texts):
        own = brute(words, least_words, least_periods)
        dropped = {k for start, length, period in own for k in range(start + period, start + length)}
        expected.append((doc_id, own, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.periodic_runs(docs, least_words, least_periods).collect()]
    assert sorted(got) == sorted(expected)
    assert periodic.periodic_runs(docs.limit(0)).isEmpty()
