"""Token-ID files: one zstandard frame per document, found through a seek table at the end.

File layout, which any zstandard reader can decompress from front to back::

    frame per document      token ids, unsigned 32-bit little-endian, content checksum on
    skippable frame         document ids, signed 64-bit little-endian
    skippable frame         zstandard's seek table: per frame the compressed size, the size
                            and a checksum; then the number of frames, a flag byte and a magic number

A reader takes the seek table from the end of the file, then fetches and
decompresses the frames of the requested documents alone.

Tasks write under names of their own, and only files listed in the manifest,
which Spark commits, belong to the store: a task that is lost or run twice
leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelflow.llm.batches import map_batches
from panelflow.llm.textbytes import slices
from panelflow.sources.tables import open_store

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
HAS_CHECKSUMS = 0x80

MANIFEST = "part int, path string, n_docs bigint, n_tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"


class StoreWriter:
    """Writes one token file, document by document."""

    def __init__(self, stream) -> None:
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int, token_bytes: bytes) -> None:
        frame = self.packer.compress(token_bytes)
        self.stream.write(frame)
        self.entries.append((len(frame), len(token_bytes), xxhash.xxh64_intdigest(token_bytes) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def finish(self) -> None:
        ids = np.array(self.doc_ids, dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        footer = FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + len(footer)) + table + footer)


class StoreReader:
    """Random access to the documents of one token file (a seekable binary file)."""

    def __init__(self, stream) -> None:
        self.stream = stream
        stream.seek(0, 2)
        size = stream.tell()
        n, _, magic = FOOTER.unpack(self._bytes(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        at = size - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._bytes(at, n * ENTRY.itemsize), dtype=ENTRY)
        self.doc_ids = np.frombuffer(self._bytes(at - 8 - n * 8, n * 8), dtype="<i8")
        self.starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self.unpacker = zstandard.ZstdDecompressor()

    def _bytes(self, at: int, n: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(n)

    def read(self, k: int) -> bytes:
        """Token bytes of the k-th document, checked against the seek table."""
        entry = self.entries[k]
        ids = self.unpacker.decompress(self._bytes(int(self.starts[k]), int(entry["packed"])))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {k} is damaged")
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers words.

    The tokenizer drops white space, never joins across it and ignores case,
    so a text's ids are those of its lower-case words in a row.  It also never
    joins a letter or digit with punctuation, so the punctuation after a word
    is set apart and the word is the same with and without it.
    """

    # Punctuation from a letter or digit to the next blank.  The apostrophe is missing, as it begins endings such as 's.
    TAIL = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ].)[!-&(-/:-@\[-`{-~]*(?![^ ])")
    # A few letters are composed with an accent in lower case only, so texts with separate accents keep their case.
    ACCENTS = re.compile("[\u0300-\u036f]")
    # Special tokens such as <|endoftext|> hold letters and punctuation.
    SPECIAL = "<|"
    # Remembered words take about 200 bytes each in every Python worker.
    MOST_WORDS = 600_000
    # The tokenizer's result for a word is many times larger than its ids.
    AT_ONCE = 2000

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[str, bytes] = {"": b""}

    def _split(self, text: str | None) -> list[str]:
        text = (text or "").replace("\n", " ")
        if self.SPECIAL not in text:
            if text.isascii() or not self.ACCENTS.search(text):
                text = text.encode().lower().decode()
            text = self.TAIL.sub(r" \g<0>", text)
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        if len(self.words) > self.MOST_WORDS:
            self.words = {"": b""}
        new = list(set().union(*split).difference(self.words))
        for k in range(0, len(new), self.AT_ONCE):
            some = new[k:k + self.AT_ONCE]
            for word, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.words[word] = np.array(encoded.ids, dtype="<u4").tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks reuse the words it knows."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        # Spark keeps every core busy with a task; threads of the tokenizer's own would only take memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, by_id: bool = True) -> DataFrame:
    """Write all documents as token files in ``folder``; returns the manifest.

    They stand in ascending doc_id order, or with ``by_id=False`` in the order
    of ``docs``, for a corpus that has been shuffled already.

    Rows with the same doc_id are all written, ordered by a hash of their text.  NULL text is
    empty: such a document holds the end id alone.  Columns other than doc_id
    and text are not read.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, n_tokens = TaskContext.get().partitionId(), None, 0
        store, root = open_store(folder)
        path = f"part-{part:05d}-{uuid.uuid4().hex}.tokens.zst"
        for rows in slices(batches, "text"):
            if writer is None:
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{path}", compression=None)
                writer = StoreWriter(stream)
            texts = _encoder(tokenizer.value).encode(rows.column("text").to_pylist())
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), texts):
                writer.add(doc_id, ids + end)
                n_tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                              "n_docs": [len(writer.doc_ids)], "n_tokens": [n_tokens]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if by_id:
        ordered = ordered.withColumn("tie", F.xxhash64("text"))
        ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    map_batches(ordered, write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token store with their place in the whole token sequence; all, or those asked for.

    The driver handles one manifest row per file, never one per document.
    """
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    rows = [(k, f.path, start) for k, (f, start) in enumerate(zip(files, starts))]
    wanted = None if doc_ids is None else np.array(doc_ids, dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{root}/{file['path']}") as stream:
                    reader = StoreReader(stream)
                    counts = reader.entries["size"].astype(np.int64) // 4
                    first = file["start"] + np.cumsum(counts) - counts
                    chosen = np.arange(len(counts)) if wanted is None else np.flatnonzero(np.isin(reader.doc_ids, wanted))
                    for k in range(0, len(chosen), 500):
                        some = chosen[k:k + 500]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": reader.doc_ids[some], "start": first[some], "n_tokens": counts[some],
                            "token_bytes": pa.array([reader.read(int(i)) for i in some], pa.binary())})

    listed = spark.createDataFrame(rows, "file int, path string, start bigint")
    if len(rows) > 1:
        listed = listed.repartitionByRange(len(rows), "file")
    return listed.mapInArrow(read, DOCUMENTS)
