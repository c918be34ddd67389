"""Fingerprints: the picking rule, the match guarantee and odd texts."""

import random

from pyspark.sql import functions as F

from panelflow.llm import winnowing


def test_fingerprints(spark):
    rng = random.Random(6)
    words = lambda n: [rng.choice(["ba", "ko", "li", "mu", "ten"]) + str(rng.randrange(200)) for _ in range(n)]
    shared = words(winnowing.WINDOW + winnowing.GRAM_WORDS - 1)
    texts = [None, "", " \n", "one", "ONE ", "two words", "same " * 400, " ".join(words(20_000))]
    texts += [" ".join(words(rng.randint(0, 60)) + shared + words(rng.randint(0, 60))) for _ in range(30)]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id int, text string, marks string")
    marked = winnowing.with_fingerprint(docs)
    assert marked.columns == ["doc_id", "text", "marks"]
    # With a window of one, every hash is picked.
    every = {r.doc_id: [h for _, h in r.all] for r in
             winnowing.with_fingerprint(docs, window=1).select("doc_id", winnowing.positions("marks").alias("all")).collect()}
    got = {r.doc_id: [tuple(p) for p in r.found] for r in marked.select("doc_id", winnowing.positions("marks").alias("found")).collect()}
    for k, hashes in every.items():
        expected = []
        for first in range(max(1, len(hashes) - winnowing.WINDOW + 1) if hashes else 0):
            window = hashes[first:first + winnowing.WINDOW]
            pick = first + max(i for i, h in enumerate(window) if h == min(window))
            if not expected or expected[-1][0] != pick:
                expected.append((pick, hashes[pick]))
        assert got[k] == expected
    assert got[0] == got[1] == got[2] == [] and got[3] == got[4] != got[5] and len(every[5]) == 1
    common = set.intersection(*({h for _, h in got[k]} for k in range(8, len(texts))))
    assert common


def test_likeness(spark):
    rows = spark.createDataFrame([([], []), ([1], []), ([1, 2], [2, 3]), ([5], [5])], "a array<int>, b array<int>")
    assert [r[0] for r in rows.select(winnowing.likeness("a", "b")).collect()] == [1.0, 0.0, 0.5, 1.0]
    assert winnowing.with_fingerprint(rows.limit(0).withColumn("text", F.lit("x"))).isEmpty()
