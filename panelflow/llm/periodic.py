"""Stretches of a text that repeat the same words over and over.

The words of a stretch go into a suffix automaton.  Its suffix links form a
tree in which the path from a prefix to the root holds all suffixes of that
prefix.  Word by word, the path of the prefix that ends there is coloured with
its end.  Path segments still carry the colour of the last prefix that passed
through them, so the colour tells where the segment's longest suffix ended
before, and its length how far back the two places agree.  Where the distance
between them is no longer than what they agree on, the text repeats itself at
that distance: a square, which belongs to the run that starts where the
agreement starts.  A link-cut tree keeps the segments, so each word costs a
logarithmic number of steps on average.

Most texts repeat nothing this way.  A run of three periods holds a long window
of words that also occurs one period earlier, so only stretches around such
windows are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.batches import map_batches
from panelflow.llm.textbytes import NOT_SPACE, Texts, Words, find_words, flat_texts, hash_words, mix, slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state of the words' automaton, and the state of every prefix.

    State 0 stands for no state, state 1 is the root.
    """
    link, length, following, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(link)
        link.append(1)
        length.append(length[last] + 1)
        following.append({})
        at = last
        while at and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at:
            target = following[at][word]
            if length[target] != length[at] + 1:
                split = len(link)
                link.append(link[target])
                length.append(length[at] + 1)
                following.append(following[target].copy())
                link[target] = split
                while at and following[at].get(word) == target:
                    following[at][word] = split
                    at = link[at]
                target = split
            link[new] = target
        last = new
        prefixes.append(new)
    return link, length, prefixes


class Paths:
    """Paths to the root of a fixed tree, cut into segments of one colour.

    Each segment is a splay tree ordered by depth.  Its top node holds the
    colour, and ``up`` of the top node is the segment's parent in the tree.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up = parents.copy()
        self.higher = [0] * len(parents)
        self.deeper = [0] * len(parents)
        self.colour = [-1] * len(parents)

    def rotate(self, node: int) -> None:
        up, higher, deeper = self.up, self.higher, self.deeper
        parent = up[node]
        above = up[parent]
        if higher[parent] == node:
            child = higher[parent] = deeper[node]
            deeper[node] = parent
        else:
            child = deeper[parent] = higher[node]
            higher[node] = parent
        if child:
            up[child] = parent
        up[parent] = node
        up[node] = above
        if higher[above] == parent:
            higher[above] = node
        elif deeper[above] == parent:
            deeper[above] = node
        else:
            self.colour[node] = self.colour[parent]

    def raise_to_top(self, node: int) -> None:
        up, higher, deeper = self.up, self.higher, self.deeper
        while True:
            parent = up[node]
            if higher[parent] != node and deeper[parent] != node:
                return
            above = up[parent]
            if higher[above] == parent or deeper[above] == parent:
                self.rotate(parent if (higher[above] == parent) == (higher[parent] == node) else node)
            self.rotate(node)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root one colour; returns its old segments as (deepest node, colour)."""
        up, deeper, colours = self.up, self.deeper, self.colour
        found, below = [], 0
        while node:
            self.raise_to_top(node)
            old = colours[node]
            if old >= 0:
                found.append((node, old))
            if deeper[node]:
                colours[deeper[node]] = old
            deeper[node] = below
            below = node
            node = up[node]
        colours[below] = colour
        return found


def runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal stretch that holds its period at least twice."""
    link, length, prefixes = suffix_links(words)
    paths = Paths(link)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        for node, before in paths.recolour(state, end):
            period = end - before
            if period <= length[node]:
                ends[before - length[node] + 1, period] = end
    return [(start, end + 1 - start, period) for (start, period), end in ends.items()]


def repeated_before(hashes: np.ndarray, offsets: np.ndarray, span: int) -> np.ndarray:
    """For each word, the distance to the last equal window of ``span`` words that starts before its own; 0 without one."""
    joined, width = hashes, 1
    while width < span:
        step = min(width, span - width)
        joined = mix(joined[:len(joined) - step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + joined[step:])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    distance = np.zeros(len(hashes), np.int64)
    whole = np.flatnonzero(text[:len(joined)] == text[span - 1:])
    order = whole[np.argsort(joined[whole], kind="stable")]
    same = np.flatnonzero((joined[order[1:]] == joined[order[:-1]]) & (text[order[1:]] == text[order[:-1]]))
    distance[order[same + 1]] = order[same + 1] - order[same]
    return distance


def stretches(hashes: np.ndarray, offsets: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold all runs of at least ``least_words`` words and ``least_periods`` periods.

    In such a run of period q, all but the first q words start windows that
    also occur at most q words earlier, and those windows number at least
    (least_periods - 1) * q - span + 1.
    """
    span = least_words - least_words // least_periods
    if len(hashes) < span:
        return
    distance = repeated_before(hashes, offsets, span)
    longest = lambda windows: (windows + span - 1) // (least_periods - 1)
    while True:
        inside = np.concatenate([[0], (distance > 0).astype(np.int8), [0]])
        first, last = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
        far = np.zeros(len(distance), bool)
        repeated = np.flatnonzero(distance)
        far[repeated] = distance[repeated] > np.repeat(longest(last - first), last - first)
        if not far.any():
            break
        distance[far] = 0
    if not len(first):
        return
    text_start = offsets[np.searchsorted(offsets, first, side="right") - 1]
    start, end = np.maximum(text_start, first - longest(last - first)), last + span - 1
    # Cut only where no later range reaches back over an earlier one.
    new = np.concatenate([[True], np.minimum.accumulate(start[::-1])[::-1][1:] >= np.maximum.accumulate(end)[:-1]])
    begins = np.flatnonzero(new)
    yield from zip(np.minimum.reduceat(start, begins).tolist(), np.maximum.reduceat(end, begins).tolist())


def joined_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words, joined by single spaces."""
    starts, ends, offsets = words
    chosen = np.flatnonzero(kept)
    bounds = np.searchsorted(chosen, offsets)
    has_next = np.ones(len(chosen), bool)
    has_next[bounds[1:][np.diff(bounds) > 0] - 1] = False
    steps = np.zeros(len(texts.data) + 1, np.int8)
    steps[starts[chosen]] += 1
    steps[ends[chosen]] -= 1
    taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    spaces = ends[chosen[has_next]]
    data[spaces], taken[spaces] = 32, True
    borders = np.concatenate([[0], np.cumsum(ends[chosen] - starts[chosen] + has_next)])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data[taken])])


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    A run is a stretch of words, as long as can be, in which words one period
    apart are identical; it has at least ``least_words`` words and
    ``least_periods`` (2 or more) of its smallest period.  ``runs`` lists
    start (word number from 0), length and period, by start, then period.
    ``collapsed`` is the text with only the first period of every run, its
    words joined by single spaces.  Words end at ASCII white space, and case
    counts.  NULL, empty and blank texts have no runs and collapse to an empty
    text.  Rows with the same doc_id are treated one by one.  A stretch that
    repeats itself takes about a kilobyte of memory a word.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            texts = flat_texts(rows.column("text"))
            words = find_words(texts, NOT_SPACE)
            hashes = hash_words(texts.data, words)
            kept = np.ones(len(hashes), bool)
            found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            for first, last in stretches(hashes, words.offsets, least_words, least_periods):
                text = int(np.searchsorted(words.offsets, first, side="right")) - 1
                codes = np.unique(hashes[first:last], return_inverse=True)[1].tolist()
                for start, length, period in runs(codes):
                    if length >= max(least_words, least_periods * period):
                        kept[first + start + period:first + start + length] = False
                        found[text].append({"start": first + start - int(words.offsets[text]), "length": length, "period": period})
            for own in found:
                own.sort(key=lambda run: (run["start"], run["period"]))
            run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "runs": pa.array(found, run_type),
                "collapsed": joined_words(texts, words, kept).cast(pa.string())})

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), find,
                       f"doc_id bigint, runs {RUNS}, collapsed string")
