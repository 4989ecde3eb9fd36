"""Token ids in binary files that give random access to any token.

A file holds the ids of consecutive documents, with ``END_ID`` after each.  Ids
are directly addressable codes: the low 8 bits of every id stand in level 0,
with a bitmap that tells which ids go on; the next 8 bits of those stand in
level 1, and so on.  A directory of counted bits gives an id's place in the
next level, so token i is read without decoding what comes before it, and the
ids of one document are a slice of each level.

Layout, all numbers little-endian: ``HEADER`` (magic, partition and file
number, documents, tokens, levels); then for each document its id (int64), a
byte that is 1 if the id is null, and the end of its tokens (uint64); then for
each level its length (uint64), its codes (a byte each), its bitmap (lowest bit
first) and, for each ``STRIDE`` bits, the set bits before (uint32).

Documents are sorted by id (null last; equal ids by a hash of their texts).
Spark writes the files with its text writer, which commits a task's files only
once; the line feed it adds at the end is not part of the format.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveycat.llm.columns import map_arrow, text_slices
from surveycat.llm.word_ids import WordIds
from surveycat.session import checkpointed

HEADER = struct.Struct("<8s5Q")
MAGIC = b"TOKCODE1"
STRIDE = 512
END_ID = 1
#: A file is closed once it has this many tokens.
FILE_TOKENS = 1 << 23
#: Where a space changes no ids, as the model splits there anyway.  ``word,`` and ``word`` then are one piece to remember.
BEFORE_MARK = r"([A-Za-z])([.,;:!?#*$%&)\]])"
#: So many distinct pieces of text are encoded in one call.
JOINED = 100


def pack(partition: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """The bytes of one file."""
    tokens = np.concatenate([np.empty(0, np.uint32), *ids])
    ends = np.cumsum([len(i) for i in ids], dtype=np.uint64)
    parts = [np.array([i or 0 for i in doc_ids], np.int64), np.array([i is None for i in doc_ids], np.uint8), ends]
    levels, rest = 0, tokens
    while levels == 0 or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), STRIDE // 8), dtype=np.uint32) if len(bits) else bits
        before = np.cumsum(blocks, dtype=np.uint32) - blocks
        parts += [np.uint64(len(rest)), rest.astype(np.uint8), bits, before.astype(np.uint32)]
        rest, levels = rest[more] >> 8, levels + 1
    return HEADER.pack(MAGIC, partition, number, len(doc_ids), len(tokens), levels) + b"".join(p.tobytes() for p in parts)


class TokenFile:
    """Reads a file from any buffer, such as ``bytes`` or a memory map."""

    def __init__(self, data):
        magic, self.partition, self.number, docs, self.n_tokens, levels = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size

        def take(kind, count: int) -> np.ndarray:
            nonlocal at
            start, at = at, at + count * np.dtype(kind).itemsize
            return np.frombuffer(data, kind, count, start)

        self.doc_ids, self.no_id, self.ends = take("<i8", docs), take("u1", docs), take("<u8", docs)
        self._levels = []
        for _ in range(levels):
            size = int(take("<u8", 1)[0])
            self._levels.append((take("u1", size), take("u1", -(-size // 8)), take("<u4", -(-size // STRIDE))))

    def _ones(self, level: int, at: int) -> int:
        """The set bits before a place of a level's bitmap."""
        codes, bits, before = self._levels[level]
        if at == 0:
            return 0
        block = (at - 1) // STRIDE
        inside = np.bitwise_count(bits[block * STRIDE // 8:at // 8]).sum(dtype=np.int64)
        part = int(bits[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(before[block]) + int(inside) + part.bit_count()

    def token(self, at: int) -> int:
        """One token id."""
        value = level = 0
        while True:
            codes, bits, _ = self._levels[level]
            value |= int(codes[at]) << 8 * level
            if not bits[at // 8] >> at % 8 & 1:
                return value
            at, level = self._ones(level, at), level + 1

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The token ids from ``start`` up to ``stop``."""
        return self._slice(0, start, stop)

    def _slice(self, level: int, start: int, stop: int) -> np.ndarray:
        codes, bits, _ = self._levels[level]
        values = codes[start:stop].astype(np.uint32)
        more = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start].astype(bool)
        if more.any():
            first = self._ones(level, start)
            values[more] |= self._slice(level + 1, first, first + int(more.sum())) << 8
        return values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, the place of its first token in the file, and its token ids."""
        start = 0
        for doc_id, no_id, end in zip(self.doc_ids.tolist(), self.no_id.tolist(), self.ends.tolist(), strict=True):
            yield None if no_id else doc_id, start, self.tokens(start, end)
            start = end


@lru_cache(maxsize=2)
def _word_ids(source: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(source)
    model.no_padding()
    model.no_truncation()

    # Pieces hold no line feed, so as a token of its own it shows where the next piece begins.
    model.add_special_tokens(["\n"])
    feed = model.token_to_id("\n")

    def encode(pieces: list[str]) -> Iterator[bytes]:
        joined = ["\n".join([*pieces[k:k + JOINED], ""]) for k in range(0, len(pieces), JOINED)]
        for got in model.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(got.ids, np.int32)
            data, start = ids.tobytes(), 0
            for stop in (4 * np.flatnonzero(ids == feed)).tolist():
                yield data[start:stop]
                start = stop + 4

    return WordIds(encode)


def write_token_files(docs: DataFrame, path: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, file_tokens: int = FILE_TOKENS) -> None:
    """Encode every whole text and write the files to ``path``, a folder that must not exist.

    The model must first split texts at white space, and letters from punctuation.  The driver reads
    ``model_file``.  A null text counts as empty; an empty table gives no file
    with documents.
    """
    source = Path(model_file).read_text()
    order = [F.col("id").asc_nulls_last(), F.col("tie")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pack(partition, number, doc_ids, ids)], pa.binary())], ["data"])

        for part in text_slices(batches, "text"):
            lists = _word_ids(source)(pc.replace_substring_regex(part["text"].cast(pa.string()), BEFORE_MARK, r"\1 \2"))
            flat, ends = lists.values.to_numpy().view(np.uint32), lists.offsets.to_numpy()
            for k, doc_id in enumerate(part["id"].to_pylist()):
                doc_ids.append(doc_id)
                ids.append(np.append(flat[ends[k]:ends[k + 1]], np.uint32(end_id)))
                size += len(ids[-1])
                if size >= file_tokens:
                    yield close()
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if doc_ids:
            yield close()

    packed = map_arrow(rows, run, "data binary")
    packed.select(F.col("data").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, end ids included, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                if len(data.as_buffer()) <= 1:
                    continue  # the text writer leaves an empty file where there is no row
                file = TokenFile(data.as_buffer())
                rows = [(d, s, len(i), zlib.crc32(i.tobytes()), file.partition, file.number) for d, s, i in file.documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    names = ["doc_id", "place", "n_tokens", "ids_crc32", "partition", "number"]
    files = spark.read.format("binaryFile").load(path).select("content")
    rows = checkpointed(map_arrow(files, run, ", ".join(f"{n} long" for n in names)))
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy("partition", "number").agg(F.sum("n_tokens").alias("size"))
             .withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size"))
    return rows.join(first, ["partition", "number"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
