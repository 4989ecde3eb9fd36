"""Long strings that occur more than once in a corpus, and what is left without them.

Texts count as UTF-8 bytes.  A byte goes when a string of ``LENGTH`` bytes that
covers it also starts anywhere else, in this document or another; strings never
cross documents.

Sorting every suffix of a corpus would move each byte many times over.  So only
suffixes at anchors are sorted: of all ``KEY``-byte strings inside a
``LENGTH``-byte string, the one with the least hash is an anchor.  Equal strings
have equal anchors, so no repetition is missed, and there is one anchor for
about 80 bytes.

1. Anchors that occur once go.  What is left is known by a bit filter of fixed
   size; its false hits cost time, never results.
2. An anchor's context is all text that a string around it can cover.  Where
   the whole context occurs twice, every string in it does.
3. The other contexts of an anchor are compared: their text to the right is
   sorted, and their text to the left is sorted backwards.  Neighbours' shared
   prefixes then tell for every start whether the same string stands elsewhere.
   An anchor with more than ``MOST_CONTEXTS`` contexts is not sorted in one
   task; Spark counts its strings one by one instead.

In a stretch that repeats a few bytes over and over, every place would be an
anchor.  There only as many strings differ as the stretch repeats bytes, so it is first
shortened by whole repeats to a length that still holds each of them twice.

A null text counts as empty, and an empty table gives no rows.  Rows are told
apart by id and text, so repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.llm.columns import map_arrow, text_slices
from surveycat.llm.suffix_sort import sort_strings
from surveycat.session import new_run_dir
from surveycat.sources.sizing import bounded_broadcast

LENGTH = 200
KEY = 48
REACH = LENGTH - KEY
#: Stretches that repeat up to this many bytes are shortened.
PERIOD = 64
MOST_CONTEXTS = 200_000
#: Bits of the filters that are sent to all tasks (8 MB).
FILTER_BITS = 1 << 26
#: Contexts are compared in runs of whole anchors of about this many.
RUN = 30_000
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(_STEP + LENGTH, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_STEP + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's anchors and the hashes of their first ``KEY`` bytes."""
    places, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(text) - LENGTH + 1, _STEP):
        data = np.frombuffer(text, np.uint8)[start:start + _STEP + LENGTH - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[:len(data)])])
        hashes = (sums[KEY:] - sums[:-KEY]) * _INVERSE[:len(data) - KEY + 1]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        edge = np.zeros(REACH, np.uint64)
        least = _sliding(hashes, np.minimum)
        chosen = _sliding(np.concatenate([edge, least, edge]), np.maximum) == hashes
        places.append(np.flatnonzero(chosen) + start)
        keys.append(hashes[chosen])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(keys)[first]


def _equal_from_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes two arrays share from their start."""
    at, step, size = 0, 256, min(len(a), len(b))
    while at < size:
        same = a[at:min(at + step, size)] == b[at:min(at + step, size)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + len(same), 2 * step
    return size


def shorten(text: bytes) -> tuple[bytes, list[tuple[int, int]]]:
    """The text with long stretches that repeat up to ``PERIOD`` bytes shortened, and the cuts.

    A cut is a place in the shortened text and the number of bytes missing there.  Both
    texts have the same strings of ``LENGTH`` bytes, and the same ones occur more than once.
    """
    data, parts, cuts, done, size, at = np.frombuffer(text, np.uint8), [], [], 0, 0, 0
    while at + 2 * PERIOD <= len(text):
        again = text.find(text[at:at + PERIOD], at + 1, at + 2 * PERIOD)
        if again < 0:
            at += PERIOD
            continue
        period = again - at
        start = at - _equal_from_start(data[done:at][::-1], data[done + period:at + period][::-1])
        stop = again + _equal_from_start(data[at:], data[again:])
        extra = (stop - start - LENGTH - 2 * period) // period * period
        if extra > 0:
            cut = start + LENGTH
            parts.append(text[done:cut])
            size += cut - done
            cuts.append((size, extra))
            done = cut + extra
        at = max(at + PERIOD, stop)
    return b"".join([*parts, text[done:]]), cuts


def place_before_cuts(start: int, end: int, cuts: list[tuple[int, int]]) -> tuple[int, int]:
    """A span of the shortened text as a span of the whole text."""
    return start + sum(n for at, n in cuts if at <= start), end + sum(n for at, n in cuts if at < end)


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``REACH + 1`` neighbours."""
    width = 1
    while 2 * width <= REACH + 1:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = REACH + 1 - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits that holds the column ``h``."""
    bit = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (hashes.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, CAST(h & 63 AS INT))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    made = np.zeros(FILTER_BITS // 64, np.int64)
    made[words["word"].to_numpy()] = words["bits"].to_numpy()
    return made.view(np.uint64)


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _scan(rows: DataFrame, fields: str, emit: Callable[..., tuple], filter_bits) -> DataFrame:
    """One row per anchor with what ``emit`` makes of a text, with the text's ``id`` and ``tie`` if asked for."""
    names = [f.split()[0] for f in fields.split(", ")]
    shared = filter_bits is not None and rows.sparkSession.sparkContext.broadcast(filter_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found, sizes = [], []
            for text, tie in zip(part["text"].to_pylist(), part["tie"].to_pylist(), strict=True):
                found.append(emit(shorten(text.encode())[0], tie, shared.value if shared else None))
                sizes.append(len(found[-1][0]))
            who = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            made = [part[n].take(who) if n in ("id", "tie") else None for n in names]
            columns = iter(zip(*found, strict=True))
            for k, name in enumerate(names):
                if made[k] is None:
                    column = next(columns)
                    made[k] = (pa.array([b for c in column for b in c], pa.binary()) if name == "context"
                               else pa.array(np.concatenate(column).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(made, names)

    return map_arrow(rows, run, fields)


def _keys(text: bytes, tie: int, bits) -> tuple:
    return (anchors(text)[1].view(np.int64),)


def _contexts(text: bytes, tie: int, bits: np.ndarray) -> tuple:
    """``key, whole, place, before, after`` of the anchors in the filter; ``whole`` is a hash of the context."""
    place, key = anchors(text)
    here = _holds(bits, key)
    place, key = place[here], key[here]
    before, after = np.minimum(place, REACH), np.minimum(len(text) - place, LENGTH)
    whole = [xxhash.xxh3_64_intdigest(text[p - b:p + a], b) for p, b, a in zip(place.tolist(), before.tolist(), after.tolist())]
    return key.view(np.int64), np.array(whole, np.uint64).view(np.int64), place, before, after


def _request(whole, place, tie):
    """A hash of one context's occurrence, the same in numpy and in Spark."""
    return whole ^ place * 2654435761 ^ tie * 1000003


def _texts(text: bytes, tie: int, bits: tuple[np.ndarray, np.ndarray]) -> tuple:
    """``key, whole, before, context`` of the occurrences that were asked for."""
    key, whole, place, before, after = _contexts(text, tie, bits[0])
    asked = _holds(bits[1], _request(whole, place, tie).view(np.uint64))
    spans = zip(place[asked].tolist(), before[asked].tolist(), after[asked].tolist())
    return key[asked], whole[asked], before[asked], [text[p - b:p + a] for p, b, a in spans]


def compare_contexts(key: np.ndarray, before: np.ndarray, context: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest start, counted back from the anchor, whose string stands in another context too.

    Contexts of different anchors never match.  Where no string does, the least is greater than the greatest.
    """
    n = len(context)
    right, right_shared = sort_strings([c[b:] for c, b in zip(context, before.tolist())])
    left, left_shared = sort_strings([c[:b + KEY][::-1] for c, b in zip(context, before.tolist())])
    least, greatest = np.full(n, LENGTH), np.full(n, -1)
    of_right, of_left = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(REACH + 1):
        of_right[right] = np.cumsum(right_shared < LENGTH - back)
        of_left[left] = np.cumsum(left_shared < KEY + back)
        pair = of_right * (n + 1) + of_left
        order = np.argsort(pair)
        same = pair[order][1:] == pair[order][:-1]
        found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        greatest[found] = back
        least[found] = np.minimum(least[found], back)
    return least, greatest


def _compare(contexts: DataFrame) -> DataFrame:
    """``key, whole, least, greatest`` of contexts that share a string with another context of their anchor."""
    names = ["key", "whole", "least", "greatest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            if kept.num_rows >= RUN:
                key = kept["key"].to_numpy()
                last = int(np.flatnonzero(key[1:] != key[:-1])[-1]) + 1 if key[0] != key[-1] else 0
                yield from results(kept.slice(0, last))
                kept = kept.slice(last)
        if kept is not None:
            yield from results(kept)

    def results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows.num_rows:
            key, whole = rows["key"].to_numpy(), rows["whole"].to_numpy()
            once = np.sort(np.unique(np.stack([key, whole]), axis=1, return_index=True)[1])
            key, whole = key[once], whole[once]
            least, greatest = compare_contexts(key, rows["before"].to_numpy()[once], rows["context"].take(pa.array(once)).to_pylist())
            some = least <= greatest
            yield pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (key, whole, least, greatest)], names)

    spread = contexts.repartition("key").sortWithinPartitions("key")
    return map_arrow(spread, run, ", ".join(f"{n} long" for n in names))


def _count(contexts: DataFrame) -> DataFrame:
    """As ``_compare``, by counting each string of each context."""
    back = F.explode(F.sequence(F.greatest(F.lit(0), LENGTH + F.col("before") - F.length("context")), F.col("before")))
    strings = (contexts.dropDuplicates(["key", "whole"]).filter(f"length(context) >= {LENGTH}").select("*", back.alias("back"))
               .withColumn("string", F.sha2(F.expr(f"substring(context, CAST(before - back + 1 AS INT), {LENGTH})"), 256)))
    again = strings.groupBy("key", "back", "string").count().filter("count > 1").select("key", "back", "string")
    return (strings.join(again, ["key", "back", "string"]).groupBy("key", "whole")
            .agg(F.min("back").alias("least"), F.max("back").alias("greatest")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``id, tie, spans``: for documents with repeated strings, the byte spans (``start, end``) they cover.

    ``tie`` is ``hash(text)``; spans may overlap, and lie in the text that ``shorten`` gives.
    """
    spark = docs.sparkSession
    rows = _rows(docs, id_col, text_col)
    repeated = _scan(rows, "key long", _keys, None).groupBy("key").count().filter("count > 1")
    known = _bit_filter(repeated.select(F.col("key").alias("h")))

    places = _scan(rows, "key long, whole long, place long, before long, after long, id long, tie int", _contexts, known)
    groups = places.groupBy("key", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("place", "tie")).alias("one"),
        F.first("before").alias("before"), F.first("after").alias("after"))
    path = new_run_dir(spark, "repeated_spans")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    anchors_of = groups.groupBy("key").agg(F.count("*").alias("contexts"), F.min("times").alias("fewest")).filter("contexts > 1 AND fewest = 1")
    asked = groups.join(anchors_of, "key").select(
        _spark_request(F.col("whole"), F.col("one.place"), F.col("one.tie")).alias("h"))
    contexts = _scan(rows, "key long, whole long, before long, context binary", _texts, (known, _bit_filter(asked)))
    large = bounded_broadcast(anchors_of.filter(F.col("contexts") > most_contexts).select("key"))
    compared = _compare(contexts.join(large, "key", "left_anti")).unionByName(_count(contexts.join(large, "key", "left_semi")))
    whole = groups.filter(f"times > 1 AND before + after >= {LENGTH}").select(
        "key", "whole", F.greatest(F.lit(0), LENGTH - F.col("after")).alias("least"), F.col("before").alias("greatest"))
    span = F.struct((F.col("place") - F.col("greatest")).alias("start"), (F.col("place") - F.col("least") + LENGTH).alias("end"))
    return (places.join(compared.unionByName(whole), ["key", "whole"]).groupBy("id", "tie")
            .agg(F.collect_set(span).alias("spans")))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("tie"), text.alias("text"))


def _spark_request(whole, place, tie):
    return whole.bitwiseXOR(place * F.lit(2654435761)).bitwiseXOR(tie.cast("long") * 1000003)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` (removed runs) and ``kept``, the bytes that are left."""
    spans = repeated_spans(docs, id_col, text_col, most_contexts)
    rows = _rows(docs, id_col, text_col).alias("d").join(
        spans.alias("s"), F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.tie") == F.col("s.tie")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sizes, merged, kept = [], [], []
            for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                data, runs = text.encode(), []
                cuts = shorten(data)[1] if found else []
                for start, end in sorted(place_before_cuts(s["start"], s["end"], cuts) for s in found or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                cuts = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                sizes.append(len(data))
                merged.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(sizes, pa.int64()), pa.array(merged, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    return map_arrow(rows.select("d.id", "text", "spans"), run,
                     f"`{id_col}` long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
