"""Near-duplicate groups and shared passages against brute force over made-up texts."""

import itertools
import random
import re

import duckdb
import pytest

from panelflow.llm import fuzzy_lines, near_dedup, passages, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, component_id string"


def words(rng, n):
    return ["".join(rng.choice(["ba", "ko", "li", "mu", "ten", "ro"]) for _ in range(rng.randint(2, 5))) for _ in range(n)]


def edited(rng, text, share):
    return [w if rng.random() > share else "".join(words(rng, 1)) for w in text]


def shingles(text, n):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))} - {()}


def brute_groups(rows, n):
    sets = {k: shingles(t, n) for k, t in rows}
    group = {k: k for k in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], k == group[k]) for k in ids}


@pytest.fixture(scope="module")
def family_rows():
    """Exact copies, families around an original, chains of edits, odd and very long texts."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "ONE", "two words", "Two  words", "a b a b a b", "a b a", "x" * 60_000]
    for _ in range(6):
        original = words(rng, rng.randint(30, 400))
        texts += [" ".join(original)] * 3 + [" ".join(edited(rng, original, 0.05)) for _ in range(25)]
        for _ in range(12):
            original = edited(rng, original, 0.04)
            texts.append(" ".join(original))
    texts += [" ".join(words(rng, 30_000))] * 2 + [" ".join(words(rng, 50)) for _ in range(50)]
    rng.shuffle(texts)
    return [(7 * k + 1, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_brute_force(spark, family_rows, n):
    docs = spark.createDataFrame([(k, t, "en", "extra") for k, t in family_rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, n).collect()}
    assert got == brute_groups(family_rows, n)


def test_large_family_keeps_all_links(spark):
    """Texts from one template, most of them close to the template but not to each other."""
    rng = random.Random(21)
    template = words(rng, 200)
    rows = []
    for k in range(1500):
        text = template[:]
        for place in rng.sample(range(200), 3 if k % 100 == 7 else 9):
            text[place] = f"w{k}x{place}"
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 2).collect()}
    expected = brute_groups(rows, 2)
    assert 1 < sum(kept for *_, kept in expected.values()) < 1500
    assert got == expected


def test_crowded_buckets_list_members_by_those_outside_the_largest_group(spark):
    rows = [(1, k, 5000 + k if k < 3 else 9, k < 3, 1000, 100_000, 3, 300) for k in range(1000)]
    members = spark.createDataFrame(rows, "band bigint, doc_id bigint, component bigint, outside boolean, size bigint, shingles bigint, "
                                          "size_outside bigint, shingles_outside bigint")
    listed = near_dedup.meeting_blocks(members).collect()
    assert len(listed) == 1000 + 3 * 4  # four blocks of at most 256 members
    met = lambda on_left: {(r.i, r.j, r.doc_id) for r in listed if r.on_left == on_left}
    pairs = {(a, b) for i, j, a in met(True) for k, m, b in met(False) if (i, j) == (k, m)}
    assert pairs == {(a, b) for a in range(3) for b in range(1000)}


def test_groups_of_a_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in queries.documents(spark, sf0001).select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, sf0001).collect()}
    assert got == brute_groups(rows, 2)


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    passage = words(rng, 55)
    number = itertools.count()
    lone = lambda n: [f"{w}{next(number)}" for w in words(rng, n)]
    clean = [" ".join(lone(n)) for n in (0, 1, 10, 200, 5000)]
    holders = [" ".join(lone(before) + passage + lone(after)) for before, after in [(0, 9), (13, 0), (300, 40), (1, 1)] * 10]
    rows = [(k, t, "en", "x") for k, t in enumerate([None, "", *clean, *holders])]
    got = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = 2 + len(clean)
    assert set(got) == set(range(first, len(rows)))
    for doc_id, row in got.items():
        found = " ".join(rows[doc_id][1].split()[row.spans[0].start:row.spans[0].end])
        assert len(row.spans) == 1 and found in " ".join(passage)
        assert 0 < row.n_surplus_words <= row.n_repeated_words if doc_id > first else row.n_surplus_words == 0


def test_passages_equal_brute_force(spark):
    """Whatever is reported occurs elsewhere in the same words, and every long repeated run is reported.

    The texts are made of a few phrases in random order, so short runs recur all the time.
    """
    rng = random.Random(31)
    phrases = [words(rng, rng.randint(3, 7)) for _ in range(60)]
    jumble = lambda n: [w for _ in range(n) for w in rng.choice(phrases)]
    long_run = words(rng, 60)
    texts = [jumble(rng.randint(0, 60)) for _ in range(80)]
    texts += [jumble(5) + long_run + jumble(5) + long_run + jumble(2), words(rng, 400)]
    least = passages.PASSAGE_WORDS
    places = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - least + 1):
            places.setdefault(tuple(text[i:i + least]), []).append((k, i))
    repeated = [set() for _ in texts]
    for found in places.values():
        for k, i in found if len(found) > 1 else []:
            repeated[k].update(range(i, i + least))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    for k, held in enumerate(repeated):
        spans = got[k].spans if k in got else []
        marked = {i for s in spans for i in range(s.start, s.end)}
        assert marked <= held and len(marked) == (got[k].n_repeated_words if k in got else 0)
    own = got[len(texts) - 2]
    assert len(own.spans) >= 2 and 30 < own.n_surplus_words < 61 + 2 * least
    assert own.surplus_spans[-1].start > 60 and len(texts) - 1 not in got


def test_crowded_line_buckets_lose_no_link(spark):
    """Orders of the same words share a hash without being similar, so most links lie across the groups of a bucket."""
    rng = random.Random(3)
    bag = words(rng, 60)
    texts = []
    for _ in range(25):
        order = rng.sample(bag, len(bag))
        for _ in range(4):
            texts.append(" ".join(order))
            order = order[:]
            k = rng.randrange(len(order) - 1)
            order[k], order[k + 1] = order[k + 1], order[k]
    texts += [" ".join(words(rng, 60)) for _ in range(20)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    hashes = {r.doc_id: r.simhash & (1 << 64) - 1 for r in fuzzy_lines.hashed_lines(docs).collect()}
    group = list(range(len(texts)))
    pairs = [(a, b) for a, b in itertools.combinations(group, 2) if (hashes[a] ^ hashes[b]).bit_count() <= fuzzy_lines.MOST_BITS]
    assert len(pairs) > 4000
    with duckdb.connect() as db:
        for a, b in pairs:
            distance = db.execute("SELECT levenshtein(?, ?)", [texts[a], texts[b]]).fetchone()[0]
            if 100 * distance <= 10 * max(len(texts[a]), len(texts[b])):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id for r in fuzzy_lines.repeated_lines(docs).collect() if r.dropped}
    assert got == {k for k, g in enumerate(group) if k != g}


def test_ordinary_lines_with_a_changed_word_are_found(spark):
    """Every pair that is similar by edit distance counts, whatever its hashes; the lines are made up."""
    rng = random.Random(8)
    texts = ["introduction", "introductions", "short list of items", "short list of item", "contents", "content"]
    for n in [*range(4, 31)] * 6:
        line = words(rng, n)
        other = line[:]
        k = rng.randrange(n)
        typo = line[k][:-1] + "x"
        other[k:k + 1] = rng.choice([words(rng, 1), [typo], [], [line[k], "so"]])
        texts += [" ".join(line), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    with duckdb.connect() as db:
        distance = lambda a, b: db.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0]
        expected = {k + 1 for k in range(0, len(texts), 2)
                    if 10 * distance(texts[k], texts[k + 1]) <= max(len(texts[k]), len(texts[k + 1]))}
    assert len(expected) > 100
    assert {r.doc_id for r in fuzzy_lines.repeated_lines(docs).collect()} == expected


@pytest.mark.parametrize("job", [near_dedup.near_duplicates, passages.repeated_passages])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
