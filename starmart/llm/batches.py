"""Helpers for Arrow batches of documents inside Python tasks: bounded slices and word splitting."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task works on at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of text (one row at least), in order."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space and number the distinct words.

    Returns (offsets, codes, words): text i holds words[codes[offsets[i]:offsets[i + 1]]].
    A null text counts as empty; empty texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the ranges [starts[i], starts[i] + counts[i]) laid end to end."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


#: Words a task remembers the ids of before it starts afresh; it bounds memory, not results.
REMEMBERED_WORDS = 800_000


class WordIds:
    """Ids of words, each distinct word encoded once and then remembered.

    ``encode`` appends the ids of a list of words to an array of 32-bit integers and returns how
    many ids each word has.
    """

    def __init__(self, encode: Callable[[list[str], array], list[int]], remembered: int = REMEMBERED_WORDS):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.known, self.sizes, self.ids = {}, array("i"), array("i")

    def places(self, words: list[str]) -> np.ndarray:
        """Where each word stands among the remembered ones."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self._forget()
            new = words
        self.sizes.extend(self.encode(new, self.ids))
        self.known.update(zip(new, range(len(self.sizes) - len(new), len(self.sizes))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def of_texts(
        self, offsets: np.ndarray, codes: np.ndarray, words: pa.Array, end: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of texts given as word codes, each text followed by the ids ``end``."""
        places = np.append(self.places(words.to_pylist()), len(self.sizes))
        counts = np.append(np.frombuffer(self.sizes, np.int32), len(end)).astype(np.int64)
        starts, counts = (np.cumsum(counts) - counts)[places], counts[places]
        codes = np.insert(codes, offsets[1:], len(places) - 1)
        ids = np.append(np.frombuffer(self.ids, np.int32), np.array(end, np.int32))
        flat = ids[gather(starts[codes], counts[codes])]
        ends = np.concatenate([[0], np.cumsum(counts[codes])])
        return ends[offsets + np.arange(len(offsets))], flat
