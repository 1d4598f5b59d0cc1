"""Quality rules on repetition: how much of a text lies in phrases and lines said before.

For several phrase lengths, rolling hashes of the words find phrases that
occurred earlier in the same text; the characters under them, each counted
once, are compared with a limit per length.  The same is done with lines.
Short texts and texts built mostly of repeated three-word phrases fail
outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, find_words, in_tasks, mixed, span_hashes, text_slices, window_hashes

#: Largest share of a text's word characters that may lie in phrases said before, by phrase length in words.
PHRASE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of the lines, and of the word characters, that may lie in lines said before.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
MIN_WORDS = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, dup_line_chars bigint, "
    "n_repeat_words bigint, " + ", ".join(f"dup_chars_{n} bigint" for n in PHRASE_LIMITS)
)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys that occur more than once, and keys that occurred before."""
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    slots = (keys >> np.uint64(44)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots, minlength=1 << 20)[slots] > 1)
    maybe = maybe[np.argsort(keys[maybe], kind="stable")]
    same = keys[maybe[1:]] == keys[maybe[:-1]]
    again[maybe[1:][same]] = True
    often[maybe[1:][same]] = often[maybe[:-1][same]] = True
    return often, again


def covered(first: np.ndarray, n: int, count: int) -> np.ndarray:
    """Mask of the ``count`` words that lie in a window of ``n`` words beginning where ``first`` is set."""
    at = np.flatnonzero(first)
    steps = np.bincount(at, minlength=count + 1) - np.bincount(at + n, minlength=count + 1)
    return np.cumsum(steps[:-1]) > 0


def count_repetition(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for texts that lie end to end in ``data``."""
    rows = len(bounds) - 1
    words = find_words(data, bounds)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]
    per_row = lambda weights: np.bincount(words.row, weights, rows).astype(np.int64)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    out = {"n_words": words.per_row, "word_chars": per_row(chars), "n_symbols": symbols[bounds[1:]] - symbols[bounds[:-1]]}

    breaks = np.flatnonzero(data == 10)
    first = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    first = first[first < len(data)]
    last = np.concatenate([first[1:], [len(data)]])[: len(first)]
    last = last - (data[last - 1] == 10)
    word_at = np.searchsorted(words.start, np.stack([first, last]))
    spoken = word_at[1] > word_at[0]
    first, last, word_at = first[spoken], last[spoken], word_at[:, spoken]
    line_row = np.searchsorted(bounds, first, side="right") - 1
    _, again = repeated(mixed(span_hashes(data, first, last) + mixed(line_row.astype(np.uint64) + np.uint64(1))))
    before = np.concatenate([[0], np.cumsum(chars)])
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = np.bincount(line_row[again], minlength=rows)
    out["dup_line_chars"] = np.bincount(line_row[again], (before[word_at[1]] - before[word_at[0]])[again], rows).astype(np.int64)

    count = len(words.start)
    hashes = span_hashes(data, words.start, words.end)
    salt = mixed(words.row.astype(np.uint64) + np.uint64(1))
    for n in (3, *PHRASE_LIMITS):
        whole = np.flatnonzero(words.row[: max(0, count - n + 1)] == words.row[n - 1 :])
        often, again = repeated(mixed(window_hashes(hashes, n)[whole] + salt[whole]))
        marks = np.zeros(count, bool)
        marks[whole[often if n == 3 else again]] = True
        under = covered(marks, n, count)
        out["n_repeat_words" if n == 3 else f"dup_chars_{n}"] = per_row(under if n == 3 else under * chars)
    return {k: v.astype(np.int64) for k, v in out.items()}


def repetition_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the counts that the rules compare.

    Null and empty texts count 0 everywhere.  Rows are judged one by one:
    repeated rows and null ids are kept as they come.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            yield batch_of(doc_id=rows.column(0), **count_repetition(data, bounds))

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return in_tasks(columns, count, f"doc_id {columns.schema[0].dataType.simpleString()}, {COUNTS}")


def judge_repetition(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repeated three-word phrases) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_dup_lines") <= LINE_LIMIT * F.col("n_lines")) & (F.col("dup_line_chars") <= LINE_CHARS_LIMIT * F.col("word_chars"))
    for n, limit in PHRASE_LIMITS.items():
        fine &= F.col(f"dup_chars_{n}") <= limit * F.col("word_chars")
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
