"""BPE encoding and decoding by one left-to-right pass over each word.

The usual way to encode a word merges pairs until none is left.  Here each
prefix of a word gets the one token its encoding ends with: of the vocabulary
tokens that end at this place (found by an Aho-Corasick automaton), it is the
one that stays next to the last token of the rest, that is, no merge ever
joins the two.  Following these tokens back from the end gives the ids.

The model is a JSON file of the ``tokenizers`` library, of the kind that lower-
cases, splits by one pattern, maps bytes to characters and marks word ends.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from surveycat.llm.columns import add_text_columns, drop_names, map_arrow
from surveycat.llm.word_ids import WordIds

NEVER = float("inf")
START = -2  # the token before a word's first
MOST_PIECES = 180_000  # what a worker remembers of pieces, words and pairs is bounded
MOST_WORDS = 300_000
MOST_PAIRS = 300_000
END = "\0"  # stands for the word-end mark; no byte is written as this character


class WordBpe:
    """A BPE model with word-end marks, read from the text of its JSON file."""

    def __init__(self, source: str):
        file = json.loads(source)
        model, steps = file["model"], file["normalizer"]["normalizers"]
        split, mapped = file["pre_tokenizer"]["pretokenizers"]
        if ([s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or file["decoder"] is not None
                or (split["behavior"], split["invert"], mapped["type"]) != ("Removed", True, "ByteLevel")):
            raise ValueError("not a lower-casing word BPE model without a decoder")
        self._vocab, self._suffix = model["vocab"], model["end_of_word_suffix"]
        # In the file's engine \s is White_Space; here it would also match U+001C to U+001F.
        self._split = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        names = {i: name for name, i in [*self._vocab.items(), *self._special.items()]}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self._rank, formed = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            if max(formed.get(left, -1), formed.get(right, -1)) >= rank:
                raise ValueError("a merge uses a token that is formed later")
            self._rank[self._vocab[left], self._vocab[right]] = rank
            formed.setdefault(left + right, rank)
        self._letters = _byte_letters()
        self._automaton = ahocorasick.Automaton()
        for name, i in self._vocab.items():
            key = name.removesuffix(self._suffix) + END if name.endswith(self._suffix) else name
            self._automaton.add_word(key, (len(key) - key.endswith(END), i))
        self._automaton.make_automaton()
        self._edges, self._fits, self._words = {}, {}, {}

    def encode(self, piece: str) -> bytes:
        """The ids of a piece of text, as the bytes of 32-bit integers."""
        if self._cut and "<" in piece:
            return b"".join(array("i", [self._special[part]]).tobytes() if part in self._special else self._plain(part)
                            for part in self._cut.split(piece))
        return self._plain(piece)

    def _plain(self, piece: str) -> bytes:
        if piece.isascii():
            piece = piece.lower()
        else:
            piece = "".join([c.lower() for c in unicodedata.normalize("NFC", piece)])
        known, found = self._words, []
        for word in self._split.findall(piece):
            ids = known.get(word)
            if ids is None:
                if len(known) > MOST_WORDS:
                    known.clear()
                letters = word if word.isascii() and word.isprintable() else "".join(map(self._letters.__getitem__, word.encode()))
                ids = known[word] = array("i", self._search(letters)).tobytes()
            found.append(ids)
        return found[0] if len(found) == 1 else b"".join(found)

    def _search(self, letters: str) -> list[int]:
        """The last token of every prefix, then back from the end."""
        size, fits = len(letters), self._fits
        last, length = [START] + [-1] * size, [0] * (size + 1)
        for at, (long, token) in self._automaton.iter(letters + END):
            end = at + 1
            if end >= size:
                if end == size:
                    continue  # a word's last letter only counts with its end mark
                end = size
            if last[end] >= 0:
                continue
            before = last[end - long]
            pair = before << 32 | token
            fit = fits.get(pair)
            if fit is None:
                fit = fits[pair] = self._test(before, token)
            if fit:
                last[end], length[end] = token, long
        if len(fits) > MOST_PAIRS:
            fits.clear()
        ids, end = [], size
        while end:
            ids.append(last[end])
            end -= length[end]
        return ids[::-1]

    def _test(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' letters is just these two tokens (from START: the right one)."""
        first = self._outer(right)[0]
        if left == START or not first:
            return bool(first)
        last = self._outer(left)[1]
        i = j = 0
        while last and i < len(last) and j < len(first):
            (x, x_until), (y, y_until) = last[i], first[j]
            rank = self._rank.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return False
            i, j = (i + 1, j) if x_until <= y_until else (i, j + 1)
        return bool(last)

    def _outer(self, token: int) -> tuple[list, list]:
        """What stands first and last in a token while it is merged: (part, rank of the merge that takes it).

        Both are empty for a token that merging never forms.
        """
        if token not in self._edges:
            name = self.tokens[token]
            ends = name.endswith(self._suffix) and name != self._suffix
            letters = list(name.removesuffix(self._suffix) if ends else name)
            letters[-1] += self._suffix * ends
            parts = [self._vocab[letter] for letter in letters]
            first, last = [], []
            while len(parts) > 1:
                rank, at = min((self._rank.get(pair, NEVER), k) for k, pair in enumerate(pairwise(parts)))
                if rank == NEVER:
                    break
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                whole = self.tokens[parts[at]] + self.tokens[parts[at + 1]]
                parts[at:at + 2] = [self._vocab[whole]]
            formed = parts == [token]
            self._edges[token] = (first + [(token, NEVER)], last + [(token, NEVER)]) if formed else ([], [])
        return self._edges[token]


def _byte_letters() -> list[str]:
    """The character that byte-level models write for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def _model(source: str) -> tuple[WordBpe, WordIds, pa.Array]:
    bpe = WordBpe(source)
    return bpe, WordIds(lambda pieces: map(bpe.encode, pieces), MOST_PIECES), pa.array(bpe.tokens, pa.string())


def encode(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text (null: none).

    The driver reads ``model_file`` and sends it to the executors.
    """
    source = Path(model_file).read_text()
    return add_text_columns(docs, text_col, "ids array<int>", lambda texts: [_model(source)[1](texts)])


def decode(docs: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``: the tokens of ``ids_col`` joined by spaces, as the library does without a decoder."""
    source = Path(model_file).read_text()
    kept = drop_names(docs, ["decoded"])

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = pc.fill_null(part[ids_col], pa.scalar([], part[ids_col].type))
                names = _model(source)[2].take(ids.flatten())
                starts = pa.array(np.concatenate([[0], np.cumsum(ids.value_lengths())]).astype(np.int32))
                yield part.append_column("decoded", pc.binary_join(pa.ListArray.from_arrays(starts, names), " "))

    return map_arrow(kept, run, StructType([*kept.schema.fields, StructField("decoded", StringType())]))
