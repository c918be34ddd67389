"""The corpus jobs against plain Python over rows that the tests build."""

import hashlib
import os
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from panelflow.llm import decontamination, queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

PASSAGE = "red fox jumps over nine lazy dogs while seven cats watch from far away on hills"
# Made up for the tests: odd white space, marks, symbols, repeats and very long texts.
ODD_TEXTS = [
    None, "", " \n\t ", "Hello, world! It's 42°C…", "a b a b a b a b", " x y", "É́ é ſ K ß İI ΑΣ", "$$$ ### | a",
    "tail<|endoftext|>next <|startoftext|>", "one\ntwo\none\n\n \none", "x" * 70_000, "Mixed CASE words Again, again; AGAIN." * 300,
    f"Before it: {PASSAGE.upper()}. After it {PASSAGE}", f"{PASSAGE} " * 40, "日本語 の テキスト", "short item here", "a\x1cb\x85c d",
]


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * k, t, "en", "s", 0) for k, t in enumerate(ODD_TEXTS)]
    write(spark, folder, "documents", rows, DOCS)
    items = [(7, PASSAGE), (10, "Short item"), (11, None), (12, "..."), (None, "lazy dogs"), (9, PASSAGE + " and beyond")]
    write(spark, folder, "benchmark", items, "item_id bigint, text string")
    return folder, {r[0]: r[1] or "" for r in rows}, items


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write(spark, folder, "documents", [], DOCS)
    write(spark, folder, "benchmark", [], "item_id bigint, text string")
    return folder


def test_token_files_hold_the_tokenizers_ids(spark, corpus):
    folder, texts, _ = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files(spark, folder).collect())) == expected


def test_benchmark_overlap_marks_every_word_of_every_occurrence(spark, corpus):
    folder, texts, items = corpus
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert len(got) == len(texts)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for doc_id, text in texts.items():
        words, hit, found = TERMS.findall(lower(text)), set(), set()
        for item_id, item in items:
            terms = TERMS.findall(lower(item))
            n = min(13, len(terms))
            for a in range(len(terms) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == terms[a:a + n]:
                        hit |= set(range(b, b + n))
                        found |= {str(item_id)} - {"None"}
        row = got[doc_id]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(found), digest), text
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_reordered_and_stretched_phrases_are_near(spark, tmp_path):
    words = PASSAGE.split()
    mixed = words[6:] + words[:6]
    texts = [PASSAGE, " ".join(mixed), " ".join([*words[:5], "very", "very", *words[5:]]), " so ".join(words), " ".join(words[:9]), "dogs lazy", None,
             " ".join(["on", "hills", *["and"] * 12, "red", *mixed, "on"])]
    items = [(7, PASSAGE), (8, "lazy dogs"), (9, "on hills far hills")]
    write(spark, tmp_path, "documents", [(k, t, "en", "s", 0) for k, t in enumerate(texts)], DOCS)
    write(spark, tmp_path, "benchmark", items, "item_id bigint, text string")
    got = {r.doc_id: r.near_item_ids for r in queries.benchmark_overlap(spark, str(tmp_path)).collect()}
    for doc_id, text in enumerate(texts):
        held, found = (text or "").split(), set()
        for item_id, item in items:
            terms = item.split()
            phrases = [set(terms[a:a + 13]) for a in range(max(1, len(terms) - 12))]
            if any(p <= set(held[b:b + decontamination.NEAR_WORDS]) for p in phrases for b in range(len(held))):
                found.add(str(item_id))
        assert got[doc_id] == sorted(found), text
    assert "7" in got[1] and "7" in got[2] and "7" not in got[3]


def test_large_benchmarks_are_looked_up_in_parts(spark, corpus, monkeypatch):
    folder, _, _ = corpus
    whole = sorted(queries.benchmark_overlap(spark, folder).collect())
    monkeypatch.setattr(decontamination, "MOST_PHRASE_WORDS", 25)
    assert sorted(queries.benchmark_overlap(spark, folder).collect()) == whole


def test_language_of_odd_texts(spark, corpus):
    folder, texts, _ = corpus
    got = {r.doc_id: r for r in queries.language(spark, folder).collect()}
    for doc_id, text in texts.items():
        assert got[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert got[doc_id].lang_pred == ("en" if any(c.isalpha() for c in text) else "und")
        assert 0 <= got[doc_id].score <= 1


def test_language_of_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in queries.documents(spark, sf001).select("doc_id", "lang").collect()}
    held = [r for r in queries.language(spark, sf001).collect() if r.held_out and lang[r.doc_id]]
    assert len(held) > 100
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("job", [queries.token_files, queries.benchmark_overlap, queries.language])
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0
