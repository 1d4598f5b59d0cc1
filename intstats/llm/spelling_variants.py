"""Spelling variants: rare words that are one letter away from a much more frequent one.

Two words are near if one letter inserted, deleted or replaced turns one into
the other.  One such change leaves the first or the last half of the letters
as they were, so only words that share a half are compared.  They are held
in a bit-sliced index: for every position and letter, one bit for each word
that has that letter there.  Going through the letters of a word, a few
operations on these bit rows tell for all indexed words at once which of
them agree so far, and which agree but for one change.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks, saved

#: Letters of a word; only A to Z are lower-cased.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
SPILL_WORDS = 1 << 18
#: Letters of the words that are indexed together.
INDEXED_LETTERS = 1 << 15


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: every run of letters in the texts and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        as_batch = lambda: batch_of(word=pa.array(list(found), pa.string()), n=pa.array(list(found.values()), pa.int64()))
        for rows in batches:
            for text in rows.column(0):
                found.update(LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(found) > SPILL_WORDS:
                    yield as_batch()
                    found.clear()
        yield as_batch()

    texts = docs.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    return in_tasks(texts, count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def shared_halves(words: DataFrame, least_length: int) -> DataFrame:
    """Deal the words into tiles, so that near words share one.

    A word of ``size`` letters meets those of the same length, and those one
    letter longer, that have the same first or last ``size / 2`` letters.
    Words of such a group are split into fragments of bounded size; tile
    (one, two) has the words of fragment ``one`` look up those of ``two``.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda size: size >= least_length)
    halves = words.select("word", "n", F.explode(sizes).alias("size")).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = halves.withColumn("half", F.when(F.col("back"), F.right("word", half)).otherwise(F.left("word", half)))
    group = ["size", "back", "half"]
    fragments = F.ceil(F.count("*") * F.col("size") / INDEXED_LETTERS).cast("int")
    groups = halves.groupBy(*group).agg(F.count("*").alias("words"), fragments.alias("fragments")).where("words > 1")
    own = F.pmod(F.xxhash64("word"), "fragments").cast("int")
    pair = lambda one, two: F.struct(one.alias("one"), two.alias("two"))
    every = F.sequence(F.lit(0), F.col("fragments") - 1)
    tiles = F.array_distinct(F.concat(F.transform(every, lambda x: pair(F.col("own"), x)), F.transform(every, lambda x: pair(x, F.col("own")))))
    dealt = halves.join(groups, group).withColumn("own", own).withColumn("tile", F.explode(tiles))
    asks = (F.col("own") == F.col("tile.one")) & (length == F.col("size"))
    return dealt.select(
        "size", "back", F.xxhash64("half", "tile").alias("tile"), "word", "n", asks.alias("asks"), (F.col("own") == F.col("tile.two")).alias("indexed")
    )


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted rows into tables of whole tiles with words of one size and about ``INDEXED_LETTERS`` letters."""
    held = None
    for rows in batches:
        table = pa.Table.from_batches([rows])
        held = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        size, back, tile = (held.column(c).to_numpy() for c in ("size", "back", "tile"))
        kind = (size[1:] != size[:-1]) | (back[1:] != back[:-1])
        ends = np.flatnonzero(kind | (tile[1:] != tile[:-1])) + 1
        kinds = np.flatnonzero(kind) + 1
        start = 0
        while len(ends) and start < ends[-1]:
            wanted = start + max(1, INDEXED_LETTERS // int(size[start]))
            end = ends[min(np.searchsorted(ends, wanted), len(ends) - 1)]
            later = kinds[np.searchsorted(kinds, start, side="right") :]
            if len(later):
                end = min(end, later[0])
            elif end == ends[-1] and end < wanted:
                break
            yield held.slice(start, end - start)
            start = end
        held = held.slice(start)
    if held is not None and len(held):
        size, back = held.column("size").to_numpy(), held.column("back").to_numpy()
        cuts = [0, *(np.flatnonzero((size[1:] != size[:-1]) | (back[1:] != back[:-1])) + 1), len(held)]
        yield from (held.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def position_index(codes: np.ndarray, letters: int) -> np.ndarray:
    """Bit rows by position and letter over the words, which are rows of letter codes."""
    words, positions = codes.shape
    bits = np.zeros((positions, letters, -(-words // 64) * 64), bool)
    bits[np.arange(positions), codes, np.arange(words)[:, None]] = True
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def one_change_away(asked: np.ndarray, index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the indexed words that one letter replaced, or one inserted, makes of each asked word.

    ``asked`` has words of ``size`` letters; code 0 stands after a word's end.
    """
    same = np.full((len(asked), index.shape[2]), ~np.uint64(0))
    replaced, longer = np.zeros_like(same), same.copy()
    for i in range(size):
        here = index[i, asked[:, i]]
        replaced = (replaced & here) | same
        same &= here
        longer = (longer & index[i + 1, asked[:, i]]) | same
    ended = index[size, 0]
    return replaced & ~same & ended, longer & ~ended


def pairs_of(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bit numbers of all set bits."""
    row, word = np.nonzero(bits)
    at, bit = np.nonzero(np.unpackbits(bits[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[at], word[at] * 64 + bit


def near_words(tiles: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form``: near words found in a tile, and the most frequent of them.

    A word has several rows if it was in several tiles; every near word is in one of them.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tiles(batches):
            size, back = table.column("size")[0].as_py(), table.column("back")[0].as_py()
            n, tile = table.column("n").to_numpy(), table.column("tile").to_numpy()
            words = table.column("word").combine_chunks()
            length = pc.utf8_length(words).to_numpy()
            letters, code = np.unique(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), return_inverse=True)
            codes = np.zeros((len(words), size + 1), np.int64)
            codes[np.arange(size + 1) < length[:, None]] = code + 1
            asks, indexed = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "indexed"))
            if not len(asks) or not len(indexed):
                continue
            replaced, longer = (pairs_of(x) for x in one_change_away(codes[asks], position_index(codes[indexed], len(letters) + 1), size))
            # a longer word is found by the shorter one only, so both learn of it
            a = np.concatenate([asks[replaced[0]], asks[longer[0]], indexed[longer[1]]])
            b = np.concatenate([indexed[replaced[1]], indexed[longer[1]], asks[longer[0]]])
            keep = tile[a] == tile[b]
            if back:  # words that share their first half too have met there
                keep &= (codes[a, : size // 2] != codes[b, : size // 2]).any(axis=1)
            a, b = a[keep], b[keep]
            order = np.lexsort((b, -n[b], a))
            a, b = a[order], b[order]
            word, first, count = np.unique(a, return_index=True, return_counts=True)
            yield batch_of(word=words.take(pa.array(word)), n_near=count, form_n=n[b[first]], form=words.take(pa.array(b[first])))

    keys = ["size", "back", "tile"]
    return in_tasks(tiles.repartition(*keys).sortWithinPartitions(*keys, "word"), look_up, "word string, n_near bigint, form_n bigint, form string")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead in the end.

    Every round doubles the steps taken, and a form is always more frequent
    than its word, so few rounds are needed.
    """
    found = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = saved(found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, text_column: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts.

    Words are the runs of at least ``least_length`` letters that occur
    ``least_count`` times or more.  A word's form is its most frequent near
    word (the first in code-point order if several are), provided that it is
    ``ratio`` times as frequent or more, else null; ``ratio`` has to be above
    1.  The root is the last word that forms lead to, or the word itself.

    Null and empty texts have no words, and a repeated row counts again.
    """
    words = count_words(docs, text_column).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = saved(words, "spelling-words")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"))).alias("best")
    near = near_words(shared_halves(words, least_length)).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    has_form = -F.col("best.order") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    )
    found = saved(found, "spelling-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
