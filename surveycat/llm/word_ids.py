"""Token ids of whole texts from the ids of their distinct words.

For tokenizers that split at white space first, a text's ids are those of its
white-space-separated pieces in order.  Most pieces repeat, so each distinct
one is encoded once per worker and remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A worker keeps at most about twice as many pieces.
MOST_KNOWN = 550_000


class WordIds:
    """Encodes texts piece by piece; ``encode`` gives the ids of new pieces as the bytes of 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most_known: int = MOST_KNOWN):
        self._encode, self._most, self._known, self._before = encode, most_known, {}, {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, as lists of 32-bit integers."""
        pieces = pc.ascii_split_whitespace(texts)
        coded = pieces.values.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self._known) > self._most:
            self._known, self._before = {}, self._known  # pieces still in use move on from the older half
        known, before = self._known, self._before
        new = [name for name in names if name not in known]
        known.update((name, before[name]) for name in new if name in before)
        new = [name for name in new if name not in known]
        known.update(zip(new, self._encode(new), strict=True))
        packed = pa.array([known[name] for name in names], pa.binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, packed), pa.scalar(b"", pa.binary()))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] // 4
        data = joined.buffers()[2]
        ids = np.frombuffer(data, np.int32)[:ends[-1]] if data is not None else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
