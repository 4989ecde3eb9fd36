"""Near-duplicates by SimHash: fingerprints, and groups of documents whose fingerprints are close.

A text is lower-cased (A-Z), cut into words at ASCII white space and into
runs of ``SHINGLE`` words, repeats included; a shorter text is one run, and a
text without words has fingerprint zero, which is linked like any other.  Each
run is hashed to 64 bits (XXH64, seed 42); a bit of the fingerprint is 1 if it
is set in over half the hashes.

Fingerprints within ``DISTANCE`` bits are linked.  With the 64 bits cut into
``BLOCKS`` parts, such a pair agrees in all but ``DISTANCE`` parts, so equal
fingerprints are collapsed first and the distinct ones meet once for each
choice of parts.  Those that agree in so many bits are compared bit-sliced: bit
b of all of them lies in one long integer, a shifted copy of it lines each up
with its k-th successor, and carry-save counters add up thousands of distances
at once.  A task sends on only the links that join its groups, never all pairs.
A group of more than ``GROUP`` is dealt to several tasks, so that any two of it meet in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.llm.columns import add_text_columns, free_name, map_arrow
from surveycat.operators.graph import connected_components
from surveycat.session import checkpointed

SHINGLE = 3
DISTANCE = 2
BLOCKS = 6
SEED = 42
#: Fingerprints compared at once; a comparison stops when all of these are too far apart.
RUN = 4096
#: Larger groups of fingerprints are compared by several tasks.
GROUP = 4096


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text as an unsigned 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint long`` (the 64 bits as a signed number)."""
    def column(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))]

    return add_text_columns(docs, text_col, "fingerprint long", column)


def close_pairs(prints: np.ndarray, group: np.ndarray, distance: int = DISTANCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs within ``distance`` bits among fingerprints of one group; rows are sorted by group."""
    place = np.arange(len(prints))
    planes = bit_planes(prints)
    step = 1
    while len(place) > step:
        same = group[place[:-step]] == group[place[step:]]
        if 2 * same.sum() < len(same):  # drop groups that are through, so that large ones go on alone
            sizes = np.bincount(group)
            place = place[sizes[group[place]] > step]
            if len(place) <= step:
                return
            planes = bit_planes(prints[place])
            same = group[place[:-step]] == group[place[step:]]
        for start in range(0, len(same), RUN):
            if same[start:start + RUN].any():
                rows = place[start:start + RUN + step]
                near = _near(planes[:, start // 8:(start + RUN + step) // 8 + 1], step, same[start:start + RUN], distance)
                yield rows[near], rows[near + step]
        step += 1


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all fingerprints, eight to a byte."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T)


def _near(planes: np.ndarray, step: int, same: np.ndarray, distance: int) -> np.ndarray:
    """The rows that are within ``distance`` bits of the row ``step`` further on, where ``same`` holds."""
    width = distance.bit_length()
    alive = int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little")
    # The counters start so high that they overflow just beyond the distance.
    spare = (1 << width) - 1 - distance
    sums = [alive if spare >> k & 1 else 0 for k in range(width)]
    for pair in range(0, 64, 2):
        a, b = (plane ^ (plane >> step) for plane in
                (int.from_bytes(planes[pair + k].tobytes(), "little") for k in (0, 1)))
        carry = (sums[0] & (a | b)) | (a & b) if width else a | b
        if width:
            sums[0] ^= a ^ b
        for k in range(1, width):
            sums[k], carry = sums[k] ^ carry, sums[k] & carry
        alive &= ~carry
        if not alive:
            break
    found = np.frombuffer(alive.to_bytes(len(same) // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(found, bitorder="little"))


def _joining(prints: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of close fingerprints that join what was apart, so fewer pairs than fingerprints."""
    root = np.arange(len(prints)).tolist()

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for left, right in close_pairs(prints, group, distance):
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = find(i), find(j)
            if a != b:
                root[b] = a
                links.append((i, j))
    return prints[np.array(links, np.int64).reshape(-1, 2)]


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """``src, dst``: links between distinct ``fingerprint`` values that connect all within ``distance`` bits."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        masks.append(F.lit(mask - (mask >> 63 << 64)))
    met = (prints.select("fingerprint", F.posexplode(F.array(*masks)).alias("choice", "mask"))
           .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint"))
    met = _dealt(met).repartition("choice", "part", "cell").sortWithinPartitions("choice", "part", "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            change = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
            last = change[-1] if len(change) else 0
            kept = rows[:, last:]  # its group may go on in the next batch
            yield links(rows[:, :last])
        yield links(kept)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        group = np.concatenate([[0], np.cumsum((rows[:3, 1:] != rows[:3, :-1]).any(axis=0))])[:rows.shape[1]]
        found = _joining(rows[3].view(np.uint64), group, distance).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["src", "dst"])

    return map_arrow(met, run, "src long, dst long").distinct()


def _dealt(met: DataFrame, largest: int = GROUP) -> DataFrame:
    """``met`` with ``cell``: large groups are cut into heaps, and each pair of heaps is a cell to compare on its own."""
    heaps = (met.groupBy("choice", "part").agg(F.count("*").alias("size")).filter(F.col("size") > largest)
             .select("choice", "part", F.ceil(F.col("size") / largest).cast("int").alias("heaps")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("heaps")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("heaps") - 1), lambda other: F.greatest(own, other) * F.col("heaps") + F.least(own, other))
    cell = F.explode(F.when(F.col("heaps").isNull(), F.array(F.lit(0))).otherwise(cells))
    return met.join(heaps, ["choice", "part"], "left").select("choice", "part", cell.alias("cell"), "fingerprint")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint long`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links,
    itself included; null ids do not count.
    """
    rows = checkpointed(add_fingerprint(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", shingle)
                        .select(id_col, "fingerprint"))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    nodes = distinct.select(F.col("fingerprint").alias("node"))
    part = connected_components(nodes, link_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    part = checkpointed(part.join(distinct, "fingerprint"))
    named = part.groupBy("component").agg(F.min("least").alias("component_id"))
    names = part.join(named, "component").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose id is its group's ``component_id``, with their columns unchanged.

    Of a group without any id all rows stay, and so do all rows that share the smallest id.
    """
    groups = near_groups(docs, id_col, text_col, shingle, distance)
    other = free_name(docs, "gone")
    gone = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(other)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(other), "left_anti")
