"""SentencePiece encoding and decoding of a corpus by suffix-array matching.

A task indexes the concatenated text of its batch in a suffix array, finds the occurrences of every
vocabulary piece by binary search, and lays them out as edges by position. Relaxing the edges then
reproduces the model's own segmentation: every stretch of text starts as single characters, and in
each sweep joins the two neighbours whose edge has the best score, leftmost first, until no edge
joins any. Characters outside the vocabulary become byte pieces, so decoding restores every text.

Pieces never cross from a character to a following space, so a batch's text is the set of its
distinct words with their leading spaces, and each of them is encoded once.

Edge cases: null and empty texts have no pieces; very long words are cut where no piece spans;
U+2581 stands for a space in this model family and decodes as one; repeated rows and ids are encoded
alike; other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import WordIds, gather, text_slices

SPACE = "▁"

#: Characters that are indexed in one suffix array.
INDEXED = 1 << 18

#: Stretches of more characters are relaxed one by one from a heap, so that their cost stays in line.
LONG_STRETCH = 1000

#: Documents that are decoded at once, and words that a task remembers the ids of.
DECODED, REMEMBERED = 512, 300_000

NO_EDGE = np.iinfo(np.int32).max


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback, as plain arrays."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        octets = [i for i in range(size) if source.is_byte(i)]
        if len(octets) != 256 or any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model must have byte pieces and no piece that spans words")
        self.first_octet = octets[0]
        self.longest = max(len(self.pieces[i]) for i in plain)
        scores = np.array([source.get_score(i) for i in range(size)])
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], NO_EDGE)
        # Characters of the vocabulary are numbered from 1; all others share the highest number.
        alphabet = sorted({c for i in plain for c in self.pieces[i]})
        self.letters = np.full(0x110000, 0xFFFF, ">u2")
        self.letters[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.single = np.full(0x110000, -1, np.int32)
        for i in plain:
            if len(self.pieces[i]) == 1:
                self.single[ord(self.pieces[i])] = i
        self.long = np.array([i for i in plain if len(self.pieces[i]) > 1])
        self.lengths = np.array([len(self.pieces[i]) for i in self.long])
        spelled = [self.letters[[ord(c) for c in self.pieces[i]]] for i in self.long]
        self.least, self.most = (self._padded(spelled, fill) for fill in (0, 0xFFFF))
        self.octets = pa.array([self._bytes(i, octets[0]) for i in range(size)], pa.binary())
        self.sizes = pc.binary_length(self.octets).to_numpy().astype(np.int64)

    def _padded(self, spelled: list[np.ndarray], fill: int) -> np.ndarray:
        rows = np.full((len(spelled), self.longest), fill, ">u2")
        for row, letters in zip(rows, spelled):
            row[: len(letters)] = letters
        return rows.view(f"S{2 * self.longest}").ravel()

    def _bytes(self, i: int, first: int) -> bytes:
        return bytes([i - first]) if first <= i < first + 256 else self.pieces[i].replace(SPACE, " ").encode()

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a piece of several characters: (position, piece number)."""
        letters = np.zeros(len(text) + self.longest, ">u2")
        letters[: len(text)] = self.letters[text]
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.least, side="left")
        counts = np.searchsorted(suffixes, self.most, side="right") - low
        return order[gather(low, counts)], np.repeat(np.arange(len(self.long)), counts)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word (with its leading spaces), as 32-bit integers."""
        found, at = [], 0
        ends = np.cumsum([len(w) for w in words]) if words else np.zeros(0, np.int64)
        while at < len(words):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + INDEXED, side="right")))
            found += self._encode(words[at:stop])
            at = stop
        return found

    def _encode(self, words: list[str]) -> list[bytes]:
        joined = "\0".join([*words, ""]).replace(" ", SPACE)
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        word_ends = np.cumsum(sizes + 1) - 1
        position, number = self.edges(text)
        length = self.lengths[number]
        # Edges by position and length; a gap that no edge spans separates independent stretches.
        table = np.full(len(text) * self.longest, -1, np.int32)
        table[position * self.longest + length - 1] = self.long[number]
        table[:: self.longest] = self.single[text]
        spans = np.bincount(position + 1, minlength=len(text) + 1) - np.bincount(position + length, minlength=len(text) + 1)
        stretch = np.cumsum(np.cumsum(spans)[: len(text)] == 0)
        start = np.delete(np.arange(len(text)), word_ends)
        starts, ids = self._relax(start, stretch, table)
        return self._split(text, starts, ids, word_ends)

    def _relax(self, start: np.ndarray, stretch: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join neighbours by their best edge, one per stretch and sweep; returns (start, id)."""
        end, done = start + 1, []
        heads = np.flatnonzero(np.append(True, np.diff(stretch[start]) != 0)) if len(start) else start
        sizes = np.diff(np.append(heads, len(start)))
        for first, size in zip(heads[sizes > LONG_STRETCH], sizes[sizes > LONG_STRETCH]):
            done.append(self._relax_long(start[first : first + size], table))
        short = np.repeat(sizes <= LONG_STRETCH, sizes)
        start, end = start[short], end[short]
        while len(start):
            group = stretch[start]
            joined = end[1:] - start[:-1]
            fits = (group[1:] == group[:-1]) & (joined <= self.longest)
            edge = np.where(fits, table[start[:-1] * self.longest + np.minimum(joined, self.longest) - 1], -1)
            key = np.append(self.ranks[edge].astype(np.int64), NO_EDGE) << 32 | np.arange(len(start))
            heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            best = np.minimum.reduceat(key, heads)
            open_ = best >> 32 < NO_EDGE
            live = np.repeat(open_, np.diff(np.append(heads, len(start))))
            done.append((start[~live], end[~live]))
            left = best[open_] & 0xFFFFFFFF
            end[left] = end[left + 1]
            live[left + 1] = False
            start, end = start[live], end[live]
        if not done:
            return start, start
        start, end = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start)
        start, end = start[order], end[order]
        return start, table[start * self.longest + end - start - 1]

    def _relax_long(self, start: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for a single stretch: joins wait in a heap by score and position."""
        first, ends = int(start[0]), dict(zip(start.tolist(), (start + 1).tolist()))
        before = {end: at for at, end in ends.items()}
        heap: list[tuple[int, int, int]] = []

        def offer(left: int | None) -> None:
            stop = ends.get(ends[left]) if left is not None else None
            if stop is not None and stop - left <= self.longest:
                rank = int(self.ranks[table[left * self.longest + stop - left - 1]])
                if rank < NO_EDGE:
                    heapq.heappush(heap, (rank, left, stop))

        for left in list(ends):
            offer(left)
        while heap:
            _, left, stop = heapq.heappop(heap)
            if left in ends and ends[left] != stop and ends.get(ends[left]) == stop:
                del ends[ends[left]]
                ends[left], before[stop] = stop, left
                offer(left)
                offer(before.get(left) if left > first else None)
        return np.array(list(ends.keys())), np.array(list(ends.values()))

    def _split(self, text: np.ndarray, start: np.ndarray, ids: np.ndarray, word_ends: np.ndarray) -> list[bytes]:
        """Turn unknown characters into byte pieces and cut the ids at the words' ends."""
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            octets = [chr(c).encode("utf-8", "replace") for c in text[start[unknown]]]
            repeats = np.ones(len(ids), np.int64)
            repeats[unknown] = [len(o) for o in octets]
            start, ids = np.repeat(start, repeats), np.repeat(ids, repeats)
            ids[ids < 0] = self.first_octet + np.frombuffer(b"".join(octets), np.uint8)
        data = ids.astype(np.int32).tobytes()
        cuts = (4 * np.searchsorted(start, word_ends)).tolist()
        return [data[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of lists of ids, without the space that encoding puts before each text."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[offsets]
        octets = np.frombuffer(self.octets.take(pa.array(ids)).buffers()[2] or b"", np.uint8)
        full = np.diff(ends) > 0
        octets = np.delete(octets[: ends[-1]], ends[:-1][full])
        ends = (ends - np.concatenate([[0], np.cumsum(full)])).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(ends), pa.py_buffer(octets)])


@lru_cache(maxsize=1)
def piece_ids(model: bytes) -> tuple[PieceModel, WordIds]:
    """The model of this Python worker and the words that it has encoded so far."""
    loaded = PieceModel(model)

    def encode(words: list[str], ids: array) -> list[int]:
        found = loaded.encode_words(words)
        ids.frombytes(b"".join(found))
        return [len(f) // ids.itemsize for f in found]

    return loaded, WordIds(encode, REMEMBERED)


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts before every run of spaces and every line break, losing nothing.

    The cuts are marked by U+0001; where a text holds that character itself, U+0002 follows it.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    texts = pc.replace_substring(pc.replace_substring(texts, SPACE, " "), "\1", "\1\2")
    lists = pc.split_pattern(pc.replace_substring_regex(texts, r"( +|\n)", "\1\\1"), "\1")
    coded = lists.values.dictionary_encode()
    words = pc.replace_substring_regex(coded.dictionary, "^\2", "\1")
    return lists.offsets.to_numpy().astype(np.int64), coded.indices.to_numpy(), words


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, pieces) for every row of ``docs`` (doc_id, text)."""
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            offsets, ids = piece_ids(model)[1].of_texts(*spaced_words(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "pieces"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the decoded ``text`` to rows of (doc_id, pieces)."""
    with open(model_file, "rb") as f:
        model = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DECODED) for b in batches for at in range(0, b.num_rows, DECODED)):
            lists = pc.fill_null(batch.column("pieces"), pa.scalar([], batch.column("pieces").type))
            offsets = lists.offsets.to_numpy()
            texts = piece_ids(model)[0].decode(offsets - offsets[0], lists.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, pieces array<int>, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text of ``documents``, decode the pieces again, and return them with their
    number and a checksum of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    decoded = decode_pieces(encoded, model_file)
    return decoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        "pieces",
    )
