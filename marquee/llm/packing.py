"""Packing documents into token sequences of a fixed length without padding.

Each task tokenizes a block of documents and looks at the histogram of their
lengths: which shallow combinations (up to three pieces) fill a window, and how
often must each be used to consume the histogram?  That is a non-negative
least-squares problem; its rounded solution places most documents uncut.  The
rest is packed greedily, cut where a window has room left.  Nothing is
shuffled, and a retried task gives the same sequences.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, chunks
from marquee.session import ship_package
from marquee.sources.tables import read_table

BINS = 64
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 1_000_000


_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_ACCENTED = np.zeros(256, bool)  # second byte of a Latin-1 letter, after 0xC3
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False
_SIGN = np.zeros(256, bool)
_SIGN[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True


class WordTokenizer:
    """Token ids of texts, for a lower-casing tokenizer that splits at white space and
    between letters and signs, and ends each part with a "</w>" token.

    Words are cut before trailing signs, so "Word", "word," and "WORD!!" share an entry,
    and every distinct part is encoded once while the cache has room for it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.used = np.zeros(1 << 20, "<u4"), np.zeros(CACHED_WORDS, np.int64), 0

    def _learn(self, keys: list[int], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new parts: plain words many at a time, all others one by one."""
        plain = _LETTER[data] | (data == 0xC3)
        plain[1:] |= _ACCENTED[data[1:]] & (data[:-1] == 0xC3)
        other = np.concatenate(([0], np.cumsum(~plain)))
        plain = other[end] == other[start]
        text = data.tobytes()
        for chosen, together in ((np.flatnonzero(plain), True), (np.flatnonzero(~plain), False)):
            parts = [text[s:e].decode() for s, e in zip(start[chosen].tolist(), end[chosen].tolist())]
            if not parts:
                continue
            coded = self.tokenizer.encode_batch_fast([" ".join(parts)] if together else parts, add_special_tokens=False)
            lists = [code.ids for code in coded]
            ids = np.array([i for ids in lists for i in ids], "<u4")
            after = (np.flatnonzero(self.ends[ids]) + 1 if together else np.cumsum([len(ids) for ids in lists]))
            assert len(after) == len(parts)
            known, size = len(self.known), self.used + len(ids)
            while size > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            while known + len(parts) >= len(self.starts):
                self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.ids[self.used:size] = ids
            self.starts[known + 1:known + 1 + len(parts)] = self.used + after
            self.known.update(zip([keys[k] for k in chosen], range(known, known + len(parts))))
            self.used = size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and the offsets of the texts."""
        words = Words(texts, lower=True)
        special = b"<|" in words.data.tobytes()  # special tokens tell upper from lower case and end in a sign
        if special:
            words = Words(texts)
        if not len(words.row):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        data, start, end = words.data, words.start, words.end
        cut = end
        for _ in range(0 if special else 3):
            cut = np.where((cut - start > 1) & _SIGN[data[cut - 1]], cut - 1, cut)
        letter = _LETTER[data[cut - 1]] | (_ACCENTED[data[cut - 1]] & (cut - start > 1) & (data[cut - 2] == 0xC3))
        cut = np.where(letter, cut, end)
        parts = 1 + (cut < end)
        place = np.concatenate(([0], np.cumsum(parts)))
        start, end = np.repeat(start, parts), np.repeat(end, parts)
        end[place[:-1]] = cut
        start[place[1:][parts == 2] - 1] = cut[parts == 2]

        distinct, first, which = np.unique(words.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        self._learn([keys[k] for k in new], data, start[first[new]], end[first[new]])
        entry = np.array([self.known[key] for key in keys])[which]
        count = self.starts[entry + 1] - self.starts[entry]
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.starts[entry] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[place[words.first]]


@lru_cache(maxsize=1)
def _combinations() -> np.ndarray:
    """One column per way to fill BINS units with one, two or three pieces: pieces by size."""
    found = [(BINS,), *((a, BINS - a) for a in range(1, BINS // 2 + 1)),
             *((a, b, BINS - a - b) for a in range(1, BINS // 3 + 1) for b in range(a, (BINS - a) // 2 + 1))]
    table = np.zeros((BINS + 1, len(found)))
    for k, sizes in enumerate(found):
        np.add.at(table[:, k], list(sizes), 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|: columns join an active set while they improve the fit."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, 0, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * (1 + np.abs(b).sum()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (trial <= 0)
            if not falling.any():
                x = trial
                break
            step = np.min(x[falling] / np.maximum(x[falling] - trial[falling], 1e-300))
            x = np.where(active, x + step * (trial - x), 0)
            active &= x > 1e-12
    return x


def pack(pieces: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows of (document, start, length) pieces, and what is left: less than one window."""
    full, by_size = [], defaultdict(list)
    for doc, start, length in pieces:
        while length >= window:
            full.append([(doc, start, window)])
            start, length = start + window, length - window
        if length:
            by_size[-(-length * BINS // window)].append((doc, start, length))
    table = _combinations()
    repeats = non_negative_least_squares(table, np.array([len(by_size[k]) for k in range(BINS + 1)], float))
    planned = []
    for k in np.flatnonzero(repeats >= 0.5):
        sizes = np.repeat(np.arange(BINS + 1), table[:, k].astype(int)).tolist()
        for _ in range(round(repeats[k])):
            if any(len(by_size[s]) < sizes.count(s) for s in sizes):
                break
            planned.append([by_size[s].pop() for s in sizes])
    rest = [piece for k in sorted(by_size) for piece in by_size[k]]
    while planned or rest:
        taken = planned.pop() if planned else []
        room = window - sum(length for *_, length in taken)
        while room and (rest or planned):
            if not rest:
                rest = planned.pop(0)
            doc, start, length = rest.pop()
            taken.append((doc, start, min(room, length)))
            if length > room:
                rest.append((doc, start + room, length - room))
            room -= taken[-1][2]
        if room:
            return full, taken
        full.append(taken)
    return full, []


def halve(pieces: list[tuple]) -> list[list[tuple]]:
    """Sequences with a power of two of tokens each, which need no padding either."""
    total, out = sum(length for *_, length in pieces), []
    pieces = pieces[::-1]
    for size in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        out.append([])
        while size:
            doc, start, length = pieces.pop()
            out[-1].append((doc, start, min(size, length)))
            if length > size:
                pieces.append((doc, start + size, length - size))
            size -= out[-1][-1][2]
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack the tokens of all texts, each followed by ``end_id``.

    One row per piece: ``id_col``, start (tokens of the text before it), length,
    tokens (little-endian 32-bit ids), doc_tokens, sequence_id and offset.
    Sequences hold ``window`` tokens; the last of a task hold a power of two.
    A null or empty text is its end id alone.  Repeated rows are packed each.
    ``tokenizer_file`` is read on the driver and must split words at white space.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting, tokens = WordTokenizer(definition.value), [], 0
        sequence = TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for (key, ids, base, total), start, length in pieces:
                    out.append((key, start, length, ids[start - base:start - base + length].tobytes(), total, sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*out)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *[pa.array(c, pa.binary() if n == "tokens" else pa.int64())
                                                  for c, n in zip(columns[1:], names[1:])]], names=names)

        for batch in chunks(batches, "text"):
            id_type = batch.schema.field(0).type
            ids, offsets = tokenizer.encode(batch.column("text"))
            for key, first, last in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                total = last - first + 1
                waiting.append(((key, np.append(ids[first:last], np.uint32(end_id)).astype("<u4"), 0, total), 0, total))
                tokens += total
            if tokens >= BLOCK_TOKENS:
                full, left = pack(waiting, window)
                yield rows(full)
                # only the tokens of the cut remains are kept in memory
                waiting = [((key, ids[s - base:s - base + n].copy(), s, total), s, n)
                           for (key, ids, base, total), s, n in left]
                tokens = sum(length for *_, length in waiting)
        if waiting:
            full, left = pack(waiting, window)
            yield rows(full + halve(left))

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
