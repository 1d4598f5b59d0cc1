"""Packing tokenised documents into sequences of a fixed length.

Documents become pieces of at most one sequence.  How many pieces there are
of each length decides the packing: a linear program over configurations
(sets of lengths that fill a sequence) is solved by multiplicative weights,
each step pricing the best configuration by dynamic programming over the
knapsack; its rounded solution then says which ranks of which length go to
which sequence.  That plan depends on the number of lengths, not of pieces.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks, kept_for, saved

CLASSES = 128
ACCURACY = 0.25
#: Words, and parts of words, whose tokens a worker remembers: about 200 MB of them.
REMEMBERED = 1 << 19
#: Longer ones seldom come again, and would only push others out.
LONGEST = 14

#: Words of these characters only change by lower-casing, one character at a time.
_PLAIN = regex.compile(r"[\x21-\x7E\u00C0-\u012F\u0131-\u017F]+")


def _split_pattern(definition: dict) -> str | None:
    """The pattern of the parts that the tokenizer's model sees, if all it does before is to lower-case and split."""
    kinds = [n["type"] for n in (definition["normalizer"] or {}).get("normalizers", [])]
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, level = steps
    plain = split["behavior"] == "Removed" and split["invert"] and not level["add_prefix_space"] and not level["use_regex"]
    return split["pattern"].get("Regex") if plain else None


def _text_tokens(definition: str, remembered: int = REMEMBERED) -> Callable[[bytes], bytes]:
    """A function from a text to its token ids as little-endian 32-bit bytes, kept for later tasks.

    Words are split as the tokenizer would, so that its model runs once for
    each distinct part; unusual words go through the whole tokenizer.
    """
    key, tokenizers = hash((definition, remembered)), kept_for(__name__)
    if key in tokenizers:
        return tokenizers[key]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer, parsed = Tokenizer.from_str(definition), json.loads(definition)
    model, pattern = tokenizer.model, _split_pattern(parsed)
    parts_of = regex.compile(pattern).findall if pattern else None
    letters_stay = bool(parts_of) and parts_of(ascii_lowercase) == [ascii_lowercase]
    special = [t["content"] for t in parsed["added_tokens"]]
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # the model reads bytes as characters; these are those of each plain character
    letters = {c: as_bytes(chr(c))[0][0] for c in range(0x80, 0x180)}

    class Remembered(dict):
        """The last results: when full, those not asked for again since the time before go."""

        older: dict = {}

        def remember(self, word, ids: bytes) -> bytes:
            if len(word) <= LONGEST:
                if len(self) >= remembered // 2:
                    self.older = dict(self)
                    self.clear()
                self[word] = ids
            return ids

        def __missing__(self, word) -> bytes:
            return self.remember(word, self.older.get(word) or self.tokens(word))

    class Parts(Remembered):
        def tokens(self, part: str) -> bytes:
            return array("I", [t.id for t in model.tokenize(part if part.isascii() else part.translate(letters))]).tobytes()

    parts = Parts()

    class Words(Remembered):
        def tokens(self, word: bytes) -> bytes:
            if letters_stay and word.isalpha():
                return parts[word.lower().decode()]
            text = word.decode()
            if parts_of and _PLAIN.fullmatch(text) and not any(s in text for s in special):
                return b"".join([parts[p] for p in parts_of(text.lower())])
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    tokens_of = Words().__getitem__
    # special tokens are special only as they are written, and an accent (first byte CC or CD) may join just one case
    cased = [b"\xcc", b"\xcd", *(s.lower().encode() for s in special)]

    def text_tokens(text: bytes) -> bytes:
        if parts_of:
            lower = text.lower()
            text = text if any(c in lower for c in cased) else lower
        return b"".join(map(tokens_of, text.split()))

    tokenizers[key] = text_tokens
    return text_tokens


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    remembered: int = REMEMBERED,
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and token ids.

    A document is its tokens and then ``end_id``; only documents longer than
    ``capacity`` are cut.  A null text counts as empty.  The tokenizer must
    treat words apart (no token crosses white space), so that words can be
    tokenised once and remembered.  ``keep_ids=False`` leaves the ids out.
    Workers short of memory can do with fewer words ``remembered``, at the
    cost of time; the result is the same.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _text_tokens(definition, remembered)
        for rows in batches:
            at, starts, parts = [], [], []
            for i, text in enumerate(rows.column("text").cast(pa.binary())):
                ids = tokens(text.as_py() or b"") + end
                for start in range(0, len(ids), 4 * capacity):
                    at.append(i)
                    starts.append(start // 4)
                    parts.append(ids[start : start + 4 * capacity])
            start = np.array(starts, np.int64)
            columns = {
                "doc_id": rows.column("doc_id").take(pa.array(at, pa.int64())),
                "piece": (start // capacity).astype(np.int32),
                "start": start,
                "length": np.array([len(p) // 4 for p in parts], np.int64),
                "ids_crc32": np.array([crc32(p) for p in parts], np.int64),
            }
            yield batch_of(**columns, **({"ids": pa.array(parts, pa.binary())} if keep_ids else {}))

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = columns.schema[0].dataType.simpleString()
    return in_tasks(columns, cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids)


def best_configuration(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many items of each size to take for the highest total price within ``room``.

    One round of the dynamic program for each item that may still fit.
    """
    space = np.arange(room + 1)[:, None] - sizes
    space = np.where(space < 0, room + 1, space)
    value, choices = np.append(np.zeros(room + 1), -np.inf), []
    for _ in range(room // int(sizes[0])):
        gain = value[space] + prices
        best = gain.argmax(axis=1)
        best_gain = gain[np.arange(room + 1), best]
        choices.append(np.where(best_gain > value[:-1], best, -1))
        if (choices[-1] < 0).all():
            break
        value[:-1] = np.maximum(value[:-1], best_gain)
    taken, at = np.zeros(len(sizes), np.int64), room
    for choice in reversed(choices):
        if choice[at] >= 0:
            taken[choice[at]] += 1
            at -= sizes[choice[at]]
    return taken


def solve_configurations(demand: np.ndarray, sizes: np.ndarray, room: int) -> dict[tuple[int, ...], float]:
    """A near-optimal fractional cover of ``demand`` by configurations, by multiplicative weights.

    A size's weight falls exponentially with how far it is covered; each step
    adds the configuration of highest weight until one of its sizes is
    covered once more.
    """
    goal = np.log(len(sizes) + 1) / ACCURACY**2
    cover, used = np.zeros(len(sizes)), {}
    while cover.min() < goal:
        taken = best_configuration(sizes * np.exp(-ACCURACY * (cover - cover.min())), sizes, room)
        step = (demand[taken > 0] / taken[taken > 0]).min()
        used[tuple(taken.tolist())] = used.get(tuple(taken.tolist()), 0.0) + step
        cover += taken * step / demand
    return {taken: amount / cover.min() for taken, amount in used.items()}


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fill sequences with pieces, given how many there are of each length.

    Returns runs of equal sequences: how many, and how many pieces of each
    length are in one.  The linear program covers the pieces over a fifth
    of a sequence, their lengths grouped into ``CLASSES`` sizes; as many whole
    sequences as it gives to each configuration are made of real pieces, the
    longest first.  All other pieces go, from the longest down, to the
    sequences with the least room that is enough, or to new ones.
    """
    unit = -(-capacity // CLASSES)
    left = {length: n for length, n in lengths.items() if n > 0}
    waiting = sorted(length for length in left if length > capacity // 5)
    demand: dict[int, int] = {}
    for length in waiting:
        demand[-(-length // unit)] = demand.get(-(-length // unit), 0) + left[length]
    sizes = np.array(sorted(demand), np.int64)
    plan = solve_configurations(np.array([demand[s] for s in sizes.tolist()], float), sizes, CLASSES) if waiting else {}
    runs: list[tuple[int, dict[int, int]]] = []
    rooms: list[tuple[int, int]] = []  # room in one sequence of a run, and the run

    def add(count: int, own: dict[int, int]) -> None:
        insort(rooms, (capacity - sum(length * n for length, n in own.items()), len(runs)))
        runs.append((count, own))

    for taken, amount in sorted(plan.items(), key=lambda x: -x[1]):
        rest = int(amount)
        while rest:
            own: dict[int, int] = {}
            for size, number in zip(sizes.tolist()[::-1], taken[::-1], strict=True):
                for _ in range(number):
                    i = bisect_right(waiting, size * unit) - 1
                    while i >= 0 and waiting[i] > (size - 1) * unit and left[waiting[i]] <= own.get(waiting[i], 0):
                        i -= 1
                    if i >= 0 and waiting[i] > (size - 1) * unit:
                        own[waiting[i]] = own.get(waiting[i], 0) + 1
            if not own:
                break
            count = min([rest, *(left[length] // n for length, n in own.items())])
            for length, n in own.items():
                left[length] -= n * count
                if not left[length]:
                    waiting.pop(bisect_left(waiting, length))
            add(count, own)
            rest -= count

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            i = bisect_left(rooms, (length, -1))
            room, run = rooms.pop(i) if i < len(rooms) else (capacity, -1)
            each = min(room // length, n)
            count, own = runs[run] if run >= 0 else (n // each, {})
            full = min(count, n // each)
            if run >= 0:
                runs[run] = (count - full, own)
                if count > full:
                    insort(rooms, (room, run))
            add(full, own | {length: own.get(length, 0) + each})
            n -= full * each
    return [run for run in runs if run[0]]


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in as few sequences as can be found.

    Every row needs a ``length`` from 1 to ``capacity``; other columns are
    kept (those named sequence_id, offset, task or nth are replaced).  Offsets
    in a sequence are gapless from 0.
    """
    pieces = pieces.drop("sequence_id", "offset", "task", "nth")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for rows in batches:
            length = rows.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = dict(zip(rows.schema.names, rows.columns, strict=True))
            yield batch_of(**columns, task=np.full(len(length), task, np.int32), nth=nth)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = saved(in_tasks(pieces, number, f"{kinds}, task int, nth bigint"), "pieces")
    counts = numbered.groupBy("task", "length").agg(F.count("*").alias("n"))
    # at most one row for each length
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequences, used = [], 0, dict.fromkeys(lengths, 0)
    for count, own in plan_sequences(lengths, capacity):
        offset = 0
        for length, n in sorted(own.items(), reverse=True):
            places.append((length, used[length], n, sequences, offset))
            used[length] += n * count
            offset += n * length
        sequences += count
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            columns = dict(zip(rows.schema.names, rows.columns, strict=True))
            length, nth = columns["length"].to_numpy(), columns.pop("nth").to_numpy() + columns.pop("before").to_numpy()
            start = np.searchsorted(table[:, 0], length)
            # ranks and lengths as one sorted number
            span = int(table[:, 1].max()) + 1 + int(nth.max(initial=0))
            at = np.searchsorted(table[:, 0] * span + table[:, 1], length * span + nth, side="right") - 1
            assert (at >= start).all()
            _, first, n, sequence, offset = table[at].T
            yield batch_of(**columns, sequence_id=sequence + (nth - first) // n, offset=offset + (nth - first) % n * length)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = numbered.join(counts.select("task", "length", before.alias("before")), ["task", "length"])
    return in_tasks(numbered.select(*pieces.columns, "nth", "before"), place, f"{kinds}, sequence_id bigint, offset bigint")

