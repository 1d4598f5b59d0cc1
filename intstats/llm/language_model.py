"""Scoring texts with a context-tree weighting model of bytes.

A text is read as its words in lower case, one space between them and a
final line break.  Each byte is eight binary decisions, predicted from the
bytes before it: every context of every length up to ``DEPTH`` has a
Krichevsky-Trofimov estimate, and the estimates along a context are mixed
with the weights that context-tree weighting gives them after all training
texts.  A unigram model of whole words is scored beside it.

The model grows with the corpus and is never in one place.  Documents are
dealt into chunks; a chunk asks for the few n-grams and words it holds, each
once; buckets of n-grams and words add up what all chunks counted, and send
back a value for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intstats.llm.text import IS_SPACE, LOWER, batch_of, find_words, in_tasks, mixed, saved, span_hashes, text_slices

#: Bytes of context, 6 at most.  An n-gram is a number: the context, last byte first, and then the byte that follows.
DEPTH = 6
#: Contexts of up to so many bytes are in many buckets; each longer one is in a single bucket.
SHARED = 2
CHUNK_BYTES = 32 << 20
END = 10
#: The token that ends every text, among hashes of words.
END_TOKEN = np.uint64(END)
GRAMS, WORDS = 0, 1


# --- texts as n-grams and words -------------------------------------------------


def normalised(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one space between them and END at the end; every text must end in white space."""
    inside = ~IS_SPACE[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    last = bounds[1:] - 1
    kept[last] = True
    new_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    out = np.where(inside, LOWER[data], 32).astype(np.uint8)[kept]
    # white space after the last word becomes the end, and the text's own last byte goes if that is another one
    end = new_bounds[1:] - 1
    double = (np.diff(new_bounds) > 1) & (out[np.maximum(end - 1, 0)] == 32)
    out[end] = END
    stay = np.ones(len(out), bool)
    stay[end[double] - 1] = False
    return out[stay], np.concatenate([[0], np.cumsum(np.diff(new_bounds) - double)])


def ngrams(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The n-gram of every byte of normalised texts; before a text stand END bytes."""
    out = text.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        before = np.full(len(text), END, np.uint64)
        before[k:] = text[:-k] if k < len(text) else before[k:]
        for i in range(k):
            at = bounds[:-1] + i
            before[at[at < len(text)]] = END
        out |= before << np.uint64(8 * (DEPTH + 1 - k))
    return out


def word_keys(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit hash for every word and every end, and the text each is in."""
    words = find_words(text, bounds)
    texts = len(bounds) - 1
    hashes = span_hashes(text, words.start, words.end) >> np.uint64(1)
    return np.append(hashes, np.full(texts, END_TOKEN)), np.append(words.row, np.arange(texts))


def tally(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs where ``counted`` is set."""
    both = keys << np.uint64(1) | ~counted
    both.sort()
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))[: len(both)]
    number = np.diff(np.append(first, len(both))) * ((both[first] & np.uint64(1)) == 0)
    return add_up(both[first] >> np.uint64(1), number)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Sums of counts by key, added part by part."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.uint64), np.empty(0, np.int64))]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        if sum(len(k) for k, _ in self.parts[1:]) > max(1 << 20, len(self.parts[0][0])):
            self.parts = [self.sums()]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        return add_up(*map(np.concatenate, zip(*self.parts, strict=True)))


# --- the context tree ------------------------------------------------------------


class Level(NamedTuple):
    """Binary decisions in all contexts of one length: (context, bits so far), estimate of a one, weight of stopping here."""

    nodes: np.ndarray
    one: np.ndarray
    stop: np.ndarray


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series after four steps up."""
    z = x + 4
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def decisions(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes (context, bits so far) and how many zeros and ones followed there."""
    context, byte = grams & ~np.uint64(255), grams & np.uint64(255)
    nodes = np.concatenate([context | (byte | np.uint64(256)) >> np.uint64(8 - j) for j in range(8)])
    ones = np.concatenate([counts * (byte >> np.uint64(7 - j) & np.uint64(1)).astype(np.int64) for j in range(8)])
    order = np.argsort(nodes, kind="stable")
    distinct, total = add_up(nodes[order], np.tile(counts, 8)[order])
    _, ones = add_up(nodes[order], ones[order])
    return distinct, total - ones, ones


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[Level, np.ndarray]:
    """A level, and the log probability of all its decisions; ``below`` sums that of the next longer contexts."""
    own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    total = own if below is None else np.logaddexp(own, below) - np.log(2)
    stop = np.ones(len(nodes)) if below is None else np.exp(own - np.log(2) - total)
    return Level(nodes, (ones + 0.5) / (zeros + ones + 1), stop), total


def grow_tree(grams: np.ndarray, counts: np.ndarray) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Levels for contexts of DEPTH bytes down to those that are in one bucket.

    Also the decisions in contexts one byte shorter: node, zeros, ones, and
    the log probability that this part of the tree gives them.
    """
    levels, below, longer = [], None, None
    for depth in range(DEPTH, SHARED - 1, -1):
        drop = np.uint64(8 * (DEPTH - depth))
        short = (grams >> np.uint64(8) >> drop << np.uint64(8)) | (grams & np.uint64(255))
        nodes, zeros, ones = decisions(*add_up(short, counts))
        if longer is not None:
            parent = longer >> np.uint64(16) << np.uint64(8) | longer & np.uint64(255)
            below = np.bincount(np.searchsorted(nodes, parent), below, len(nodes))
        if depth == SHARED:
            return levels, (nodes, zeros, ones, below)
        level, below = weigh(nodes, zeros, ones, below)
        levels.append(level)
        longer = nodes
    raise ValueError("DEPTH must be more than SHARED")


def predict(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each n-gram; levels from the longest contexts to the empty one."""
    score = np.zeros(len(grams))
    context, byte = grams >> np.uint64(8), grams & np.uint64(255)
    for j in range(8):
        bits = (byte | np.uint64(256)) >> np.uint64(8 - j)
        one, known = np.full(len(grams), 0.5), np.zeros(len(grams), bool)
        for i, level in enumerate(levels):
            if len(level.nodes):
                node = context >> np.uint64(8 * i) << np.uint64(8) | bits
                at = np.minimum(np.searchsorted(level.nodes, node), len(level.nodes) - 1)
                seen = level.nodes[at] == node
                mix = np.where(known, level.stop[at] * level.one[at] + (1 - level.stop[at]) * one, level.one[at])
                one = np.where(seen, mix, one)
                known |= seen
        score += np.log10(np.where(byte >> np.uint64(7 - j) & np.uint64(1), one, 1 - one))
    return score


# --- counting and scoring on Spark -------------------------------------------------


def key_runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Consecutive rows with the same key, in a partition sorted by the columns."""

    def cut() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in columns])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if end > start:
                    yield tuple(key[:, start].tolist()), batch.slice(start, end - start)

    for key, parts in groupby(cut(), lambda x: x[0]):
        yield key, (rows for _, rows in parts)


def _packed(*arrays: np.ndarray) -> list[pa.Array]:
    """Each array as one binary value: first bytes first, as sorted keys and small counts compress well that way."""
    return [pa.array([a.ravel().view(np.uint8).reshape(-1, a.itemsize).T.tobytes()], pa.binary()) for a in arrays]


def _unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(value.as_py(), np.uint8).reshape(size, -1).T).view(kind).ravel()


def count_chunks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For every chunk and bucket: the keys its texts hold, and how often the training texts among them do."""
    for (chunk,), parts in key_runs(batches, "chunk"):
        tallies = {GRAMS: Tally(), WORDS: Tally()}
        for rows, data, bounds in text_slices(parts):
            text, bounds = normalised(data, bounds)
            learn = ~np.array(rows.column("held_out"))
            tallies[GRAMS].add(*tally(ngrams(text, bounds), np.repeat(learn, np.diff(bounds))))
            keys, row = word_keys(text, bounds)
            tallies[WORDS].add(*tally(keys, learn[row]))
        for kind, sums in tallies.items():
            keys, counts = sums.sums()
            # n-grams share a bucket if the SHARED + 1 bytes before their last one are the same
            bucket = mixed(keys >> np.uint64(8 * (DEPTH - SHARED)) if kind == GRAMS else keys) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[b] : ends[b + 1]]
                k, n = _packed(keys[own], counts[own])
                yield batch_of(kind=np.array([kind], np.int32), bucket=np.array([b], np.int32), chunk=np.array([chunk], np.int64), keys=k, counts=n)


def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every bucket: all trained keys with their counts, and what its part of the tree adds to short contexts."""
    for (kind, bucket), parts in key_runs(batches, "kind", "bucket"):
        sums = Tally()
        for rows in parts:
            for k, n in zip(rows.column("keys"), rows.column("counts"), strict=True):
                keys, counts = _unpacked(k, np.uint64), _unpacked(n, np.int64)
                sums.add(keys[counts > 0], counts[counts > 0])
        keys, counts = sums.sums()
        top = grow_tree(keys, counts)[1] if kind == GRAMS and len(keys) else [np.empty(0)] * 4
        k, n, *top = _packed(keys, counts, np.stack([np.asarray(x, float) for x in top]))
        total = [np.array([x], np.int64) for x in (len(keys), counts.sum())]
        yield batch_of(kind=np.array([kind], np.int32), bucket=np.array([bucket], np.int32), keys=k, counts=n, top=top[0], distinct=total[0], total=total[1])


def shared_decisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each bucket adds to the decisions in contexts of SHARED bytes, as rows."""
    for rows in batches:
        for part in rows.column("top"):
            node, zeros, ones, below = _unpacked(part, float).reshape(4, -1)
            yield batch_of(node=node.astype(np.int64), zeros=zeros, ones=ones, below=below)


def short_contexts(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> list[Level]:
    """The levels from SHARED bytes of context to none, from the sums over all buckets."""
    levels = []
    for _ in range(SHARED + 1):
        level, total = weigh(nodes, zeros, ones, below)
        levels.append(level)
        nodes, parent = np.unique(nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255), return_inverse=True)
        zeros, ones, below = (np.bincount(parent, x, len(nodes)) for x in (zeros, ones, total))
    return levels


def answer_chunks(batches: Iterator[pa.RecordBatch], top: list[Level]) -> Iterator[pa.RecordBatch]:
    """For every bucket, after its model: a value for each key that a chunk asked for."""
    unseen = [Level(*[np.empty(0)] * 3)] * (DEPTH - SHARED)
    for (kind, _), parts in key_runs(batches, "kind", "bucket"):
        known, values, levels = np.empty(0, np.uint64), np.empty(0), unseen + top
        for rows in parts:
            for chunk, k, n in zip(rows.column("chunk").to_pylist(), rows.column("keys"), rows.column("counts"), strict=True):
                keys = _unpacked(k, np.uint64)
                if chunk < 0:
                    known, values = keys, _unpacked(n, np.int64).astype(float)
                    if kind == GRAMS and len(keys):
                        levels = grow_tree(keys, values.astype(np.int64))[0] + top
                        values = predict(keys, levels)
                    continue
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                new = known[at] != keys if len(known) else np.ones(len(keys), bool)
                found = np.zeros(len(keys))
                found[~new] = values[at[~new]]
                if kind == GRAMS:
                    found[new] = predict(keys[new], levels)
                k, v = _packed(keys, found.astype(np.float32) if kind == GRAMS else found)
                yield batch_of(chunk=np.array([chunk], np.int64), kind=np.array([kind], np.int32), keys=k, counts=v)


def score_chunks(batches: Iterator[pa.RecordBatch], tokens: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Score the texts of every chunk with the answers that come before them."""
    for _, parts in key_runs(batches, "chunk"):
        answers, tables = {GRAMS: [], WORDS: []}, None
        for rows in parts:
            asked = rows.filter(pa.compute.greater_equal(rows.column("kind"), 0))
            for kind, k, v in zip(asked.column("kind").to_pylist(), asked.column("keys"), asked.column("counts"), strict=True):
                answers[kind].append((_unpacked(k, np.uint64), _unpacked(v, np.float32 if kind == GRAMS else float)))
            rows = rows.slice(asked.num_rows)
            if rows.num_rows and tables is None:
                tables = {}
                for kind, found in answers.items():
                    keys, values = map(np.concatenate, zip(*found, strict=True))
                    order = np.argsort(keys)
                    tables[kind] = keys[order], values[order].astype(float)
                answers.clear()
            for part, data, bounds in text_slices([rows]):
                text, bounds = normalised(data, bounds)
                texts = len(bounds) - 1
                grams = ngrams(text, bounds)
                order = np.argsort(grams)
                # looked up in order, and each distinct one once
                grams = grams[order]
                first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                values = tables[GRAMS][1][np.searchsorted(tables[GRAMS][0], grams[first])]
                row = np.repeat(np.arange(texts), np.diff(bounds))[order]
                score = np.bincount(row, np.repeat(values, np.diff(np.append(first, len(grams)))), texts)
                keys, row = word_keys(text, bounds)
                count = tables[WORDS][1][np.searchsorted(tables[WORDS][0], keys)]
                yield batch_of(
                    doc_id=part.column("doc_id"),
                    held_out=part.column("held_out"),
                    n_tokens=np.bincount(row, minlength=texts),
                    n_known=np.bincount(row, count > 0, texts).astype(np.int64),
                    train_tokens=np.full(texts, tokens),
                    base_score=np.bincount(row, np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))), texts),
                    score=score,
                    bits_per_byte=-score / np.log10(2) / np.diff(bounds),
                )


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from all documents that are not held out, and score every document.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that training texts have), train_tokens, base_score (unigram model of
    words) and score (the byte model), both log10 probabilities of the whole
    text, and the score as bits per byte.  A null text counts as empty and has
    its end alone.  Where ``held_out`` is null the document is learned from.
    """
    text = F.concat(F.coalesce(F.col(text_column), F.lit("")), F.lit("\n"))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_BYTES))
    buckets = 16 * max(1, round(chunks**0.5))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    counted = docs.repartition(chunks, "chunk").sortWithinPartitions("chunk")
    counted = in_tasks(counted, lambda b: count_chunks(b, buckets), "kind int, bucket int, chunk bigint, keys binary, counts binary")
    counted = saved(counted, "language-model-counts")
    merged = counted.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket")
    merged = in_tasks(merged, merge_buckets, "kind int, bucket int, keys binary, counts binary, top binary, distinct bigint, total bigint")
    model = saved(merged, "language-model")
    shared = in_tasks(model.where(F.col("kind") == GRAMS).select("top"), shared_decisions, "node bigint, zeros double, ones double, below double")
    # one row for each decision after two bytes: a few million at most, whatever the texts
    shared = shared.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toPandas()
    top = short_contexts(shared["node"].to_numpy(np.uint64), *[shared[c].to_numpy(float) for c in ("zeros", "ones", "below")])
    tokens, distinct = model.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    tokens, distinct = tokens or 0, distinct or 0

    asked = counted.select("kind", "bucket", "chunk", "keys", F.lit(None).cast("binary").alias("counts"))
    asked = model.select("kind", "bucket", F.lit(-1).cast("bigint").alias("chunk"), "keys", "counts").union(asked)
    asked = asked.repartition("kind", "bucket").sortWithinPartitions("kind", "bucket", "chunk")
    answers = in_tasks(asked, lambda b: answer_chunks(b, top), "chunk bigint, kind int, keys binary, counts binary")

    nothing = F.lit(None)
    answers = answers.select("chunk", "kind", "keys", "counts", nothing.cast(kind).alias("doc_id"), nothing.cast("boolean").alias("held_out"), nothing.cast("string").alias("text"))
    texts = docs.select("chunk", F.lit(-1).alias("kind"), nothing.cast("binary").alias("keys"), nothing.cast("binary").alias("counts"), "doc_id", "held_out", "text")
    both = answers.union(texts).repartition(chunks, "chunk").sortWithinPartitions("chunk", F.desc("kind"))
    columns = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"
    return in_tasks(both, lambda b: score_chunks(b, tokens, distinct), f"doc_id {kind}, {columns}")
