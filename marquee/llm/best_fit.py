"""Packing whole documents into as few token sequences as possible, best fit first.

A document stays in one piece unless it is longer than a sequence.  Pieces go,
as they come, to the open sequence that they fill best.  A bitset tells which
amounts of free space the open sequences have, so the best one is the lowest
set bit at or above the piece's length.  Only a fixed number of sequences are
open at a time; when one more is needed, the fullest closes.  Each task packs
its own documents, so nothing is shuffled and a retried task gives the same
sequences.
"""

from __future__ import annotations

import json
import os
import re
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

#: Pieces of so many tokens are collected and placed longest first, which leaves fewer gaps.
BLOCK_TOKENS = 1_000_000
CACHED_PARTS = 1_000_000
#: Blanks beyond ASCII join the parts around them, and special tokens may hold blanks.
NOT_PLAIN = re.compile("<\\||[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
BLANK_AND_LETTERS = re.compile(" [A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
ALPHANUMERIC, SIGN, ACCENTED = np.zeros((3, 256), bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
SIGN[0x21:0x7F] = ~ALPHANUMERIC[0x21:0x7F]
ACCENTED[0x80:0xC0] = True  # second byte of a Latin-1 letter, after 0xC3
ACCENTED[[0x97, 0xB7]] = False


def byte_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Bytes that Latin-1 shows stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in shown} | {
        chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}


class ByteTokenizer:
    """Token ids of texts, for a byte-level tokenizer that never joins a word to the blanks after it.

    Such a text can be cut before any run of blanks, and between a word and the signs that
    end it.  Each distinct part, with the blanks before it, is encoded once while the cache
    has room.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)]
                  for pair in json.loads(definition)["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        letters = byte_letters()
        ranks = {bytes(map(letters.get, token)): i for token, i in vocabulary.items()}
        self.words = Encoding("words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[int, bytes] = {}

    def _learn(self, keys: list[int], parts: list[str]) -> None:
        """Encode new parts: blank and letters many at a time, all others one by one."""
        plain = [k for k, part in enumerate(parts) if BLANK_AND_LETTERS.fullmatch(part)]
        ids = np.array(self.words.encode_ordinary("".join(parts[k] for k in plain)), "<u4")
        first = np.flatnonzero(self.opens[ids]).tolist()
        assert len(first) == len(plain)
        data = ids.tobytes()
        self.known.update((keys[k], data[4 * a:4 * b]) for k, a, b in zip(plain, first, [*first[1:], len(ids)]))
        others = [k for k in range(len(parts)) if keys[k] not in self.known]
        coded = self.tokenizer.encode_batch_fast([parts[k] for k in others], add_special_tokens=False)
        self.known.update((keys[k], np.array(code.ids, "<u4").tobytes()) for k, code in zip(others, coded))

    def encode(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Little-endian 32-bit ids of all texts, and how many ids come before each text and in all."""
        words = Words(texts)
        data, bounds = words.data, words.bounds
        if not len(data):
            return b"", np.zeros(len(texts) + 1, np.int64)
        cut = words.end
        for _ in range(3):
            cut = cut - ((cut - words.start > 1) & SIGN[data[cut - 1]])
        accented = (cut - words.start > 1) & (data[cut - 2] == 0xC3) & ACCENTED[data[cut - 1]]
        ends = np.zeros(len(data) + 1, bool)
        ends[cut[ALPHANUMERIC[data[cut - 1]] | accented]] = True
        ends[words.end] = True
        whole = pa.compute.match_substring_regex(texts, NOT_PLAIN.pattern).fill_null(False)
        for row in np.flatnonzero(whole):
            ends[bounds[row] + 1:bounds[row + 1]] = False
        ends[bounds] = True
        end = np.flatnonzero(ends[1:]) + 1
        start = np.append(0, end[:-1])

        distinct, place, which = np.unique(words.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PARTS:
            self.known = {}
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        self._learn([keys[k] for k in new], [data[s:e].tobytes().decode() for s, e in
                                             zip(start[place[new]].tolist(), end[place[new]].tolist())])
        coded = [self.known[key] for key in keys]
        count = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        base, count = (np.cumsum(count) - count)[which], count[which]
        after = np.append(0, np.cumsum(count))
        ids = np.frombuffer(b"".join(coded), "<u4")[np.repeat(base - after[:-1], count) + np.arange(after[-1])]
        return ids.tobytes(), after[np.searchsorted(end, bounds, "right")]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, whose later tasks find the known parts."""
    return ByteTokenizer(definition)


class OpenSequences:
    """At most ``limit`` sequences with room left, found by their free space."""

    def __init__(self, window: int, limit: int, first_id: int = 0):
        self.window, self.limit, self.next_id = window, limit, first_id
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit s is set if a sequence has room for s tokens
        self.count = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space]
        sequence = found.pop()
        if not found:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``window`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.window, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.window - space


def cut(total: int, window: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first."""
    first = total % window or window
    return [(0, first), *((start, window) for start in range(first, total, window))]


def fit_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 2,
                  open_sequences: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the tokens of all texts, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    One row per piece: ``id_col``, piece (from 0), start (tokens of the text
    before it), length, tokens (little-endian 32-bit ids), sequence_id and
    offset.  Only texts of more than ``window`` tokens are cut.  A null or empty
    text is its end id alone.  Repeated rows are packed each.
    ``tokenizer_file`` is read on the driver.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_col, "piece", "start", "length", "tokens", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition.value)
        sequences = OpenSequences(window, open_sequences, TaskContext.get().partitionId() << 40)
        waiting, tokens, key_type, end = [], 0, None, end_id.to_bytes(4, "little")

        def placed() -> pa.RecordBatch:
            waiting.sort(key=lambda piece: -piece[3])
            places = [sequences.place(piece[3]) for piece in waiting]
            types = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([*zip(*waiting), *zip(*places)], types)], names=names)

        for batch in chunks(batches, "text"):
            key_type = batch.schema.field(0).type
            ids, offsets = tokenizer.encode(batch.column("text"))
            for key, first, last in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                coded = ids[4 * first:4 * last] + end
                waiting += [(key, piece, start, length, coded[4 * start:4 * (start + length)])
                            for piece, (start, length) in enumerate(cut(last - first + 1, window))]
                tokens += last - first + 1
            if tokens >= BLOCK_TOKENS:
                yield placed()
                waiting, tokens = [], 0
        if waiting:
            yield placed()

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, tokens binary, sequence_id long, offset long")


def fitted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return fit_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
