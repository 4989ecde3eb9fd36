"""Fill-in-the-middle: move the middle of a text to its end, so that a model learns to write what is missing.

A text is cut into units, each a word with the white space before it; white space
at the end is a unit of its own.  Two cut ranks drawn from the document's id part
the units into prefix, middle and suffix.  Half of the documents stay as they are, and so
do empty texts and texts that hold a marker.  The others become
``<P>prefix<S>suffix<M>middle`` or, four times in five, ``<S>suffix<P>prefix<M>middle``.

The code points before a cut are found in an indexable skip list.  Its express lanes
carry for each node how many units and how many code points it spans.  A search
goes along a lane while the next node still fits into the rank, then one lane down.

A null text counts as empty, and a null id as empty text in the draw.  The same id always gives the same cuts.
Documents are handled one by one in a single pass without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveycat.llm.columns import drop_names, map_arrow, text_slices

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
#: Percent of documents that are rearranged, and of these the percent with the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80
SEED = 42
FIELDS = "n_units long, form string, prefix_chars long, middle_chars long, arranged string"


class WidthSkipList:
    """The units of a text with their widths in code points; each node of a lane spans ``STEP`` nodes of the lane below."""

    STEP = 32

    def __init__(self, widths: np.ndarray):
        self.n_units = len(widths)
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths)]
        while len(units) > self.STEP:
            starts = np.arange(0, len(units), self.STEP)
            units, widths = np.add.reduceat(units, starts), np.add.reduceat(widths, starts)
            self.lanes.append((units, widths))

    def code_points_before(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        node = passed = chars = 0
        for units, widths in reversed(self.lanes):
            node *= self.STEP
            while node < len(units) and passed + units[node] <= rank:
                passed += int(units[node])
                chars += int(widths[node])
                node += 1
        return chars


def unit_widths(text: str) -> np.ndarray:
    ends = np.fromiter((m.end() for m in UNIT.finditer(text)), np.int64)
    return np.diff(ends, prepend=0)


def draws(doc_id, seed: int = SEED) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def arrange(text: str, doc_id, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """The values of ``FIELDS`` for one text."""
    units = WidthSkipList(unit_widths(text))
    first, second, chosen, order = draws(doc_id, seed)
    if not text or chosen % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return units.n_units, "plain", None, None, text
    cuts = sorted((first % (units.n_units + 1), second % (units.n_units + 1)))
    a, b = (units.code_points_before(rank) for rank in cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return units.n_units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.n_units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``docs`` with the columns ``FIELDS``; columns with these names are replaced."""
    new = StructType.fromDDL(FIELDS)
    kept = drop_names(docs, [n for n in new.names if n.lower() not in (id_col.lower(), text_col.lower())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            made = [arrange(text or "", key, seed) for text, key in
                    zip(part[text_col].to_pylist(), part[id_col].to_pylist(), strict=True)]
            columns = [pa.array(values, kind) for values, kind in
                       zip(zip(*made, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *new.names])

    return map_arrow(kept, run, StructType(kept.schema.fields + new.fields))


def restore(arranged: Column, form: Column) -> Column:
    """The text that was rearranged.  It held no marker, and none can arise where parts meet."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(arranged, end, 1), start, -1)

    middle = F.substring_index(arranged, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(arranged))
