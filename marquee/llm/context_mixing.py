"""Text scores from a context-mixing language model over words.

Each word is coded as a few yes/no questions, "is it what followed this
context last time?", and by its frequency in the corpus if all are answered
no.  The contexts, hashed, are the last two words and the last word, each in
the same text and anywhere in the corpus.  Several
predictors estimate each answer; a logistic mixer weighs them with weights
chosen by the recent answers and learned online, and a last step corrects the
mixed probability by how often such a probability came true.

Documents are handled in shards of a few megabytes.  What follows each context
is counted over the whole corpus: a shard deals its contexts out to buckets by
their hash, and each bucket sends back the sums for what the shard has dealt to
it, in the same order.  No task needs the corpus's vocabulary, however large it
grows, and the numbers travel packed, since a corpus has about as many contexts
as words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, chunks, mix
from marquee.session import ship_package
from marquee.sources.scratch import StagedTables
from marquee.sources.tables import read_table

SHARD_BYTES = 9 << 20
FOLDS = 5
#: Texts of this fold are scored only; of the others, one tunes the mixer and the rest supply contexts.
HELD_OUT, TUNING = 1, 4
END = np.uint64(1)
#: A context is known by the upper 40 bits of its hash, what follows it by 24: together one number.
SUCCESSOR_BITS = np.uint64(24)
SUCCESSOR = np.uint64((1 << 24) - 1)
#: Contexts that a bucket gets, counted with repeats; one that occurs more often than PART_SIZE is split over buckets.
BUCKET_SIZE = 3_000_000
PART_SIZE = 1_000_000
#: A shard reports contexts that make up this share of its tokens, as they may have to be split.
FREQUENT_SHARE = 1 / 4000
FIRST_WEIGHTS = np.array([0.0, 0.2, 0.3, 0.2, 0.3])
TUNING_BATCH = 8192


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text and the hashes of all: its words in lower case, then an end."""
    words = Words(texts, lower=True)
    count = words.count + 1
    hashes = np.full(count.sum(), END)
    inner = np.ones(len(hashes), bool)
    inner[np.cumsum(count) - 1] = False
    hashes[inner] = words.hashes()
    return count, hashes


class Tokens:
    """Tokens of some texts, as places in a vocabulary of ``size`` words."""

    def __init__(self, count: np.ndarray, word: np.ndarray, size: int):
        self.count, self.word, self.size = count, word, size
        self.first = np.cumsum(count) - count
        self.text = np.repeat(np.arange(len(count)), count)

    def before(self, values: np.ndarray, start: int) -> np.ndarray:
        """Each token's predecessor in ``values``; ``start`` at the beginning of a text."""
        shifted = np.roll(values, 1)
        shifted[self.first] = start
        return shifted


def corpus_contexts(tokens: Tokens, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the last word and of the last two before each token; 0 where the text has fewer."""
    words = np.append(vocabulary, np.uint64(0))
    previous = tokens.before(tokens.word, tokens.size)
    last, earlier = words[previous], words[tokens.before(previous, tokens.size)]
    return last, np.where(earlier != 0, mix(earlier) ^ last, np.uint64(0))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with their first bytes side by side, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(value: pa.Scalar) -> np.ndarray:
    """The numbers of a packed value or of a plain list."""
    if isinstance(value, pa.ListScalar):
        return np.asarray(value.values, np.int64)
    data = value.as_py()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    return packed(np.diff(numbers, prepend=np.uint64(0)))


def unpacked_sorted(value: pa.Scalar) -> np.ndarray:
    numbers = unpacked(value).view(np.uint64)
    return numbers if isinstance(value, pa.ListScalar) else np.cumsum(numbers, dtype=np.uint64)


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(unpacked, column)])


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _successor_code(words: np.ndarray) -> np.ndarray:
    return (words ^ np.uint64(1 << 63)) >> np.uint64(40)


class Parts:
    """Contexts so frequent that what follows them is counted in several parts, each under a key of its own."""

    def __init__(self, contexts: list[int], parts: list[int]):
        order = np.argsort(np.array(contexts, np.uint64))
        self.contexts, self.parts = np.array(contexts, np.uint64)[order], np.array(parts, np.uint64)[order]

    @staticmethod
    def key(context: np.ndarray, part: np.ndarray) -> np.ndarray:
        return np.where(part == 0, context, mix((context << SUCCESSOR_BITS) + part) >> SUCCESSOR_BITS)

    def dealt(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The key under which each successor of a context is counted."""
        place, there = _found(self.contexts, context)
        at = np.flatnonzero(there)
        keys = context.copy()
        keys[at] = self.key(context[at], successor[at] % self.parts[place[at]])
        return keys

    def all_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The split contexts among the sorted ``keys``, once for each part, and the parts' keys."""
        there = _found(keys, self.contexts)[1]
        parts = self.parts[there].astype(np.int64)
        context = np.repeat(self.contexts[there], parts)
        part = np.arange(len(context)) - np.repeat(np.cumsum(parts) - parts, parts)
        return context, self.key(context, part.astype(np.uint64))


class Followers:
    """A shard's contexts as sorted keys, and how often which words follow each in its texts to learn from."""

    def __init__(self, tokens: Tokens, fold: np.ndarray, vocabulary: np.ndarray, split: Parts):
        last, both = corpus_contexts(tokens, vocabulary)
        learned = ((fold != HELD_OUT) & (fold != TUNING))[tokens.text]
        code = _successor_code(vocabulary)[tokens.word]
        self.after_two = both >> SUCCESSOR_BITS
        pairs, words, keys = [], [], [vocabulary >> SUCCESSOR_BITS]
        for context in (last, both):
            at = np.flatnonzero(learned & (context != 0))
            words.append(tokens.word[at])
            pairs.append(split.dealt(context[at] >> SUCCESSOR_BITS, code[at]) << SUCCESSOR_BITS | code[at])
        keys = np.sort(np.concatenate((*keys, self.after_two[both != 0])))
        keys = keys[_runs(keys)]
        keys = np.sort(np.concatenate((keys, split.all_keys(keys)[1])))
        self.keys = keys[_runs(keys)]
        pairs = np.concatenate(pairs)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = _runs(pairs)
        self.word = np.concatenate(words)[order[first]]
        self.pairs, self.hits = pairs[first], np.diff(np.append(first, len(pairs)))
        self.first = np.append(np.searchsorted(self.pairs >> SUCCESSOR_BITS, self.keys), len(self.pairs))


def _seen(first: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Hits of all successors of each context; ``first`` tells where its successors begin and, at last, the end."""
    return np.diff(np.append(0, np.cumsum(hits))[first])


def _stored_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, Tokens, np.ndarray]]:
    """Number, fold of each text, tokens and vocabulary of each stored shard."""
    for batch in batches:
        for i, shard in enumerate(batch.column("shard").to_pylist()):
            fold, count, token = (unpacked(batch.column(c)[i]) for c in ("fold", "n_tokens", "token"))
            vocabulary = unpacked_sorted(batch.column("word")[i])
            yield shard, fold, Tokens(count, token, len(vocabulary)), vocabulary


def _dealt(buckets: int, split: Parts):
    """What each bucket gets from a shard: words and how often they occur, contexts and what follows them.

    Words are contexts too and are not sent twice.
    """
    inner = np.array([(i << 40) // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, fold, tokens, vocabulary in _stored_tokens(batches):
            found = Followers(tokens, fold, vocabulary, split)
            count = np.bincount(tokens.word[(fold != HELD_OUT)[tokens.text]], minlength=len(vocabulary))
            follow, successor = np.diff(found.first), found.pairs & SUCCESSOR
            word_at = [0, *np.searchsorted(vocabulary >> SUCCESSOR_BITS, inner), len(vocabulary)]
            key_at = [0, *np.searchsorted(found.keys, inner), len(found.keys)]
            is_word = _found(vocabulary >> SUCCESSOR_BITS, found.keys)[1]
            rows = []
            for bucket in range(buckets):
                w, k = slice(*word_at[bucket:bucket + 2]), slice(*key_at[bucket:bucket + 2])
                pair = slice(found.first[k.start], found.first[k.stop])
                rows.append((shard, bucket, packed_sorted(vocabulary[w]), packed(count[w]), packed_sorted(found.keys[k][~is_word[k]]),
                             packed(follow[k]), packed(successor[pair]), packed(found.hits[pair])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["shard", "bucket", "word", "count", "context", "follow", "successor", "hits"])
    return run


def _summed(pairs: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each context, how often any word followed it, and its most frequent successor with its hits."""
    if not len(pairs):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64)
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = _runs(pairs)
    pairs, hits = pairs[first], np.add.reduceat(hits[order], first)
    context = pairs >> SUCCESSOR_BITS
    first = _runs(context)
    top = np.maximum.reduceat(hits.astype(np.uint64) << SUCCESSOR_BITS | pairs & SUCCESSOR, first)
    return context[first], np.add.reduceat(hits, first), (top >> SUCCESSOR_BITS).astype(np.int64), top & SUCCESSOR


class Bucket:
    """Words, contexts, (context, successor) pairs and their hits, as each shard has dealt them to a bucket."""

    def __init__(self, table: pa.Table):
        self.words = [unpacked_sorted(w) for w in table["word"]]
        self.contexts = [np.sort(np.concatenate((w >> SUCCESSOR_BITS, unpacked_sorted(c))))
                         for w, c in zip(self.words, table["context"])]
        self.contexts = [c[_runs(c)] for c in self.contexts]
        self.first = [np.append(0, np.cumsum(unpacked(f))) for f in table["follow"]]
        self.pairs = [np.repeat(c, np.diff(f)) << SUCCESSOR_BITS | unpacked(s).view(np.uint64)
                      for c, f, s in zip(self.contexts, self.first, table["successor"])]
        self.hits = [unpacked(h) for h in table["hits"]]

    def summed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return _summed(np.concatenate(self.pairs), np.concatenate(self.hits))


def _answers(table: pa.Table) -> pa.Table:
    """What the corpus knows of the words and contexts that shards have dealt to a bucket, in each shard's order.

    The most frequent successor is told by its place among those the shard has sent, from 1, or apart if it is none of them.
    Hits are those in other shards.
    """
    dealt = Bucket(table)
    distinct, word = np.unique(np.concatenate(dealt.words), return_inverse=True)
    total = np.bincount(word, _joined(table["count"]), minlength=len(distinct)).astype(np.int64)
    known, seen, hits, successor = dealt.summed()
    rows, at = [], 0
    for i, (context, first, pair, own_hits) in enumerate(zip(dealt.contexts, dealt.first, dealt.pairs, dealt.hits)):
        place, there = _found(known, context)
        place = place[there]
        own, sent = _found(pair, context[there] << SUCCESSOR_BITS | successor[place])
        choice, more_hits, more_seen = np.zeros((3, len(context)), np.int64)
        choice[there] = np.where(sent, own - first[:-1][there] + 1, 0)
        more_hits[there] = hits[place]
        more_hits[np.flatnonzero(there)[sent]] -= own_hits[own[sent]]
        more_seen[there] = seen[place]
        stop = at + len(dealt.words[i])
        rows.append((table["shard"][i].as_py(), table["bucket"][i].as_py(), 0 if i else int((total > 0).sum()), *map(packed, (
            total[word[at:stop]], choice, successor[place][~sent], more_hits, more_seen - _seen(first, own_hits)))))
        at = stop
    return pa.table([pa.array(c) for c in zip(*rows)], names=["shard", "bucket", "new", "count", "choice", "other", "hits", "seen"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its texts as tokens, and its frequent contexts."""
    def row(held: list[tuple], number: int) -> pa.RecordBatch:
        ids, fold, n_bytes, count, hashes = zip(*held)
        fold, n_bytes, count = map(np.concatenate, (fold, n_bytes, count))
        vocabulary, word = np.unique(np.concatenate(hashes), return_inverse=True)
        contexts = np.sort(np.concatenate(corpus_contexts(Tokens(count, word, len(vocabulary)), vocabulary)) >> SUCCESSOR_BITS)
        first = _runs(contexts)
        times = np.diff(np.append(first, len(contexts)))
        frequent = (times >= FREQUENT_SHARE * len(word)) & (contexts[first] != 0)
        lists = {"id": pa.concat_arrays(ids), "fold": fold, "n_bytes": n_bytes, "n_tokens": count,
                 "frequent": contexts[first][frequent].view(np.int64), "times": times[frequent]}
        return pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([len(word)]),
             *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in lists.values()),
             pa.array([packed(word)]), pa.array([packed_sorted(vocabulary)])], names=["shard", "size", *lists, "token", "word"])

    held, size, number = [], 0, 0
    for batch in chunks(batches, "text"):
        text = batch.column("text")
        n_bytes = np.asarray(pa.compute.binary_length(text), np.int64)
        held.append((batch.column("id"), np.asarray(batch.column("fold")), n_bytes, *hashed_words(text)))
        size += n_bytes.sum()
        if size >= SHARD_BYTES:
            yield row(held, number)
            held, size, number = [], 0, number + 1
    if held:
        yield row(held, number)


def _so_far(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags were set earlier in the same group; ``first`` marks where groups begin."""
    total = np.cumsum(flags) - flags
    return total - total[first][np.cumsum(first) - 1]


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def mixed(inputs: np.ndarray, gate: np.ndarray, answer: np.ndarray, tuning: np.ndarray) -> np.ndarray:
    """Probability of a yes from stretched predictions, with weights learned online where ``tuning``."""
    gates = int(gate.max(initial=0)) + 1
    weights = np.tile(FIRST_WEIGHTS, (gates, 1))
    certainty = np.tile(4 * np.eye(len(FIRST_WEIGHTS)), (gates, 1, 1))
    places = np.flatnonzero(tuning)
    for start in range(0, len(places), TUNING_BATCH):
        batch = places[start:start + TUNING_BATCH]
        for g in range(gates):
            some = batch[gate[batch] == g]
            x = inputs[some]
            p = _squash(x @ weights[g])
            certainty[g] += (x * (p * (1 - p))[:, None]).T @ x
            weights[g] += np.linalg.solve(certainty[g], x.T @ (answer[some] - p))
    p = _squash(np.einsum("ij,ij->i", inputs, weights[gate]))
    step = np.rint(2 * _stretch(p)).astype(np.int64) + 24 + 49 * gate
    came_true = np.bincount(step[places], answer[places], minlength=49 * gates)
    asked = np.bincount(step[places], minlength=49 * gates)
    return np.clip((came_true[step] + 50 * p) / (asked[step] + 50), 1e-5, 1 - 1e-4)


def log_scores(tokens: Tokens, fold: np.ndarray, known: dict[str, np.ndarray],
               after_two: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Per text: log10 probability of the answers, and the words left to be coded by frequency.

    ``known`` holds what the corpus tells about each word of the vocabulary; a
    successor is a place in it, its size if outside, or -1 if there is none.
    ``after_two`` holds successor, hits and seen for the two words before each token.
    """
    size, word, n = tokens.size, tokens.word, len(tokens.word)
    if after_two is None:
        after_two = {"successor": np.full(n, -1), "hits": np.zeros(n, np.int64), "seen": np.zeros(n, np.int64)}
    starts = np.zeros(n, bool)
    starts[tokens.first] = True
    previous = tokens.before(word, size)

    def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        return order, np.append(True, keys[order][1:] != keys[order][:-1])

    def last_time(order: np.ndarray, begins: np.ndarray) -> np.ndarray:
        guess = np.full(n, -1, np.int32)
        guess[order[1:]] = np.where(begins[1:], -1, word[order[:-1]])
        return guess

    context = tokens.text * (size + 1) + previous
    by_word, begins = grouped(context)
    successor = np.append(known["successor"], -1).astype(np.int32)[previous]
    likeliest = after_two["successor"].astype(np.int32)
    guesses = (last_time(*grouped(context * (size + 1) + tokens.before(previous, size))), likeliest,
               last_time(by_word, begins), successor)
    del context

    logs, open_ = np.zeros(n), np.ones(n, bool)
    tuning = (fold == TUNING)[tokens.text]
    for number, guess in enumerate(guesses):
        made, answer = guess >= 0, guess == word
        asked = open_ & made
        for earlier in guesses[:number]:
            asked &= guess != earlier
        at = np.flatnonzero(asked)
        if len(at):
            in_text = (_so_far(answer, starts)[at] + 0.4) / (_so_far(made, starts)[at] + 1.5)
            after_word = np.empty(n, np.float32)
            after_word[by_word] = (_so_far(answer[by_word], begins) + 0.4) / (_so_far(made[by_word], begins) + 1.0)
            agrees = (guess == successor)[at]
            hits, seen = (np.append(known[c], 0)[previous[at]] for c in ("hits", "seen"))
            in_corpus = (agrees * hits + 0.4) / (seen + 1.0)
            after_both = ((guess == likeliest)[at] * after_two["hits"][at] + 0.4) / (after_two["seen"][at] + 0.8)
            inputs = np.ones((len(at), len(FIRST_WEIGHTS)), np.float32)
            for column, p in enumerate((in_text, after_word[at], in_corpus, after_both), 1):
                inputs[:, column] = _stretch(p)
            hit = tokens.before(answer, False)
            gate = hit[at].astype(np.int64) + (hit & tokens.before(hit, False))[at] + 3 * agrees
            p = mixed(inputs, gate, answer[at], tuning[at])
            logs[at] += np.log10(np.where(answer[at], p, 1 - p))
        open_ &= ~(asked & answer)
    frequency = np.log10(known["count"] + 0.5)[word]
    total = lambda values: np.bincount(tokens.text, values, minlength=len(tokens.count))
    return {"n_known": total((known["count"] > 0)[word]).astype(np.int64), "frequency_logs": total(frequency),
            "logs": total(logs + np.where(open_, frequency, 0)), "n_left": total(open_).astype(np.int64)}


def _told(tokens: Tokens, fold: np.ndarray, vocabulary: np.ndarray, answers: pa.Table,
          split: Parts) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """What the corpus knows of each word of a shard, and of the two words before each token."""
    found = Followers(tokens, fold, vocabulary, split)
    choice, hits, seen = (_joined(answers[c]) for c in ("choice", "hits", "seen"))
    seen += _seen(found.first, found.hits)
    successor, word = np.zeros(len(choice), np.uint64), np.full(len(choice), -1, np.int32)
    own = choice > 0
    pair = (found.first[:-1] + choice - 1)[own]
    hits[own] += found.hits[pair]
    successor[own], word[own] = found.pairs[pair] & SUCCESSOR, found.word[pair]
    # of words with the same code, the shard's most frequent one is meant
    other = ~own & (seen > 0)
    successor[other] = _joined(answers["other"]).view(np.uint64)
    code = _successor_code(vocabulary)
    by_code = np.lexsort((-np.bincount(tokens.word, minlength=len(vocabulary)), code))
    place, there = _found(code[by_code], successor[other])
    word[other] = np.where(there, by_code[place], len(vocabulary))

    context, key = split.all_keys(found.keys)
    if len(context):
        part, first = np.searchsorted(found.keys, key), _runs(context)
        at = np.searchsorted(found.keys, context)
        value = hits[part].astype(np.uint64) << SUCCESSOR_BITS | successor[part]
        top = np.maximum.reduceat(value, first)
        best = value == np.repeat(top, np.diff(np.append(first, len(value))))
        word[at[best]] = word[part[best]]
        seen[at[first]] = np.add.reduceat(seen[part], first)
        hits[at[first]] = top >> SUCCESSOR_BITS

    def follows(wanted: np.ndarray) -> dict[str, np.ndarray]:
        place, there = _found(found.keys, wanted)
        return {"successor": np.where(there, word[place], -1), "hits": np.where(there, hits[place], 0),
                "seen": np.where(there, seen[place], 0)}
    return {"count": _joined(answers["count"])} | follows(vocabulary >> SUCCESSOR_BITS), follows(found.after_two)


def _score(split: Parts):
    """Scores of a shard's texts, with the answers of all buckets."""
    def run(shard: pa.Table, answers: pa.Table) -> pa.Table:
        (_, fold, tokens, vocabulary), = _stored_tokens(shard.combine_chunks().to_batches())
        scores = log_scores(tokens, fold, *_told(tokens, fold, vocabulary, answers.sort_by("bucket"), split))
        new_words = np.zeros(len(fold), np.int64)
        new_words[0] = np.asarray(answers["new"]).sum()
        return pa.table({c: shard[c].combine_chunks().flatten() for c in ("id", "fold", "n_bytes", "n_tokens")}
                        | {c: pa.array(v) for c, v in scores.items()} | {"new_words": pa.array(new_words)})
    return run


def _deal(shards: DataFrame, buckets: int, split: Parts) -> DataFrame:
    return shards.select("shard", "fold", "n_tokens", "token", "word").mapInArrow(
        _dealt(buckets, split), "shard long, bucket long, word binary, count binary, context binary, follow binary, "
                                "successor binary, hits binary").groupBy("bucket")


def corpus_followers(shards: DataFrame, buckets: int = 1) -> DataFrame:
    """Per context: its most frequent successor in the whole corpus, how often that and how often any word followed."""
    def rows(table: pa.Table) -> pa.Table:
        context, seen, hits, successor = Bucket(table).summed()
        return pa.table({"context": context.view(np.int64), "seen": seen, "hits": hits, "successor": successor.view(np.int64)})
    return _deal(shards, buckets, Parts([], [])).applyInArrow(rows, "context long, seen long, hits long, successor long")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts outside the held-out fold.

    The fold is the CRC-32 of the id, modulo 5; a null id counts as an empty
    one.  Returns one row per input row: ``id_col``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known``, ``train_tokens``, ``base_score`` (log10
    probability by word frequency alone), ``score`` (log10 probability by the
    mixed model) and ``bits_per_byte`` (null for texts without bytes).  Null
    texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    tables = StagedTables(spark, "context-mixing")
    rows = docs.select(F.col(id_col).alias("id"),
                       F.expr(f"cast(crc32(cast(coalesce(cast(`{id_col}` as string), '') as binary)) % {FOLDS} as int)").alias("fold"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = tables.write(rows.mapInArrow(
        _shards, f"shard long, size long, id array<{kind}>, fold array<int>, n_bytes array<long>, n_tokens array<long>, "
                 "frequent array<long>, times array<long>, token binary, word binary"), "shards")
    buckets = 2 * (shards.agg(F.sum("size")).first()[0] or 0) // BUCKET_SIZE + 1
    frequent = (shards.selectExpr("inline(arrays_zip(frequent, times))").groupBy("frequent").agg(F.sum("times").alias("times"))
                .where(F.col("times") > PART_SIZE).collect())
    split = Parts([r.frequent for r in frequent], [r.times // PART_SIZE + 1 for r in frequent])
    answers = _deal(shards, buckets, split).applyInArrow(
        _answers, "shard long, bucket long, new long, count binary, choice binary, other binary, hits binary, seen binary")
    scored = tables.write(
        shards.drop("size", "frequent", "times").groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
            _score(split), f"id {kind}, fold int, n_bytes long, n_tokens long, n_known long, frequency_logs double, "
                           "logs double, n_left long, new_words long"), "scores")
    tables.drop("shards")
    total, distinct = scored.selectExpr(f"coalesce(sum(n_tokens) filter (where fold <> {HELD_OUT}), 0)",
                                        "coalesce(sum(new_words), 0)").first()
    scale = math.log10(total + 0.5 * (distinct + 1))
    return (scored.select(F.col("id").alias(id_col), (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                          F.lit(total).cast("long").alias("train_tokens"),
                          (F.col("frequency_logs") - F.col("n_tokens") * scale).alias("base_score"),
                          (F.col("logs") - F.col("n_left") * scale).alias("score"), "n_bytes")
            .withColumn("bits_per_byte", F.expr("-score * log2(10D) / nullif(n_bytes, 0)")).drop("n_bytes"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder."""
    return score_texts(read_table(spark, folder, "documents"))
