"""Language identification of texts that may mix languages.

Every language has a distribution over hashed byte n-grams, learned from
labelled texts.  A text is cut into short windows, each with a likelihood
under every language; expectation-maximisation finds the proportions in
which the languages make up the text.  Of the nested sets of its most
probable languages, the one with the best penalised likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks, saved, text_slices

ORDERS = (1, 2, 3, 4)
SLOTS = 1 << 18
WINDOW = 64
ROUNDS = 12
#: Texts learned from, for each language.  More change the n-gram frequencies very little.
TRAINING_TEXTS = 2000
UNDETERMINED = "und"

#: Bytes as n-grams see them: lower case, everything of ASCII but letters as a space.
FOLDED = np.full(256, 32, np.uint8)
FOLDED[97:123] = np.arange(97, 123)
FOLDED[65:91] = np.arange(97, 123)
FOLDED[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # by n-gram slot and language; the last slot is for n-grams that end outside the text


def ngram_slots(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the slot of the n-gram that begins at each byte; SLOTS if it leaves the text."""
    folded = FOLDED[data].astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    for n in ORDERS:
        gram[: len(data) - n + 1] |= folded[n - 1 :] << np.uint32(8 * (n - 1))
        slot = ((gram + np.uint32(n)) * np.uint32(2654435761) ^ (gram >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(14)
        yield np.where(room >= n, slot, SLOTS).astype(np.int64)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn n-gram distributions from ``TRAINING_TEXTS`` texts of each language, chosen by a hash of their ids.

    Rows without text or language are not used; without any row the model
    knows no language.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    # of a large language, only the hashes that can be among the first are ranked: four times as many as needed
    sizes = rows.groupBy("lang").count().where(F.col("count") > 4 * TRAINING_TEXTS).collect()
    least = [F.when(F.col("lang") == r["lang"], F.lit((4 * TRAINING_TEXTS << 64) // r["count"] - (1 << 63))) for r in sizes]
    early = rows.select("id", "lang").where(F.xxhash64("id") <= F.coalesce(*least, F.lit((1 << 63) - 1)))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = saved(early.withColumn("nth", nth).where(F.col("nth") <= TRAINING_TEXTS).select("id").distinct(), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches):
            names, which = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            at = np.repeat(which, np.diff(bounds))
            for slots in ngram_slots(data, bounds):
                keys, n = np.unique(at * (SLOTS + 1) + slots, return_counts=True)
                yield batch_of(lang=pa.array(names[keys // (SLOTS + 1)].tolist(), pa.string()), slot=keys % (SLOTS + 1), n=n)

    counted = in_tasks(rows.join(chosen, "id").select("text", "lang"), count, "lang string, slot bigint, n bigint")
    table = counted.where(F.col("slot") < SLOTS).groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((SLOTS + 1, len(languages)))
    for i, name in enumerate(languages):
        own = table[table["lang"] == name]
        counts[own["slot"], i] = own["n"]
    smooth = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * SLOTS)) / len(ORDERS)
    smooth[SLOTS] = 0
    return LanguageModel(languages, smooth.astype(np.float32))


def mixture(window_scores: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log-likelihood they reach.

    ``first`` has each text's first window; every text has one at least.
    """
    per_text = np.diff(np.append(first, len(window_scores)))
    best = window_scores.max(axis=1)
    chance = np.exp(window_scores - best[:, None])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = chance * np.repeat(share, per_text, axis=0)
        total = part.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(part / total, first) / per_text[:, None]
    likely = np.log((chance * np.repeat(share, per_text, axis=0)).sum(axis=1) + 1e-300) + best
    return share, np.add.reduceat(likely, first)


def language_shares(data: np.ndarray, bounds: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The proportion of each language in each text; zeros for an empty text."""
    out = np.zeros((len(bounds) - 1, len(model.languages)))
    size = np.diff(bounds)
    full = np.flatnonzero(size > 0)
    if not len(full) or not model.languages:
        return out
    windows = -(-size[full] // WINDOW)
    first = np.cumsum(windows) - windows
    starts = np.repeat(bounds[:-1][full] - first * WINDOW, windows) + np.arange(windows.sum()) * WINDOW
    scores = np.zeros((len(starts), len(model.languages)))
    for slots in ngram_slots(data, bounds):
        scores += np.add.reduceat(model.log_likelihood[slots], starts, axis=0)

    share, most = mixture(scores, first, np.ones((len(full), len(model.languages))))
    rank = np.argsort(np.argsort(-share, axis=1), axis=1)
    best = np.full(len(full), -np.inf)
    for k in range(1, len(model.languages) + 1):
        penalty = (k - 1) * (2 + np.log(windows + 1))
        # no set is likelier than all languages together, so larger ones cannot win any more
        if (most - penalty <= best).all():
            break
        share, likely = mixture(scores, first, (rank < k).astype(float))
        likely -= penalty
        better = likely > best
        best = np.where(better, likely, best)
        out[full[better]] = share[better]
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: lang_pred, score (the language's share of the text) and all its languages.

    Null texts and texts without a letter are ``und`` with score 0.  If the
    model knows no language, ``lang_pred`` of all other texts is null.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for rows, data, bounds in text_slices(batches):
            share = np.column_stack([language_shares(data, bounds, model), np.zeros(len(bounds) - 1)])
            top = np.where(np.array(rows.column("lettered")) & (share.max(axis=1) > 0), share.argmax(axis=1), len(names) - 1)
            found = [{n: float(s) for n, s in zip(names, own, strict=True) if s > 0.01} if t < len(names) - 1 else {} for own, t in zip(share, top, strict=True)]
            unknown = np.array(rows.column("lettered")) & (not model.languages)
            yield batch_of(
                doc_id=rows.column("doc_id"),
                lang_pred=pa.array(np.where(unknown, None, names[top]).tolist(), pa.string()),
                score=np.clip(share[np.arange(len(top)), top], 0, 1),
                languages=pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64())),
            )

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), lettered)
    kind = columns.schema[0].dataType.simpleString()
    return in_tasks(columns, identify, f"doc_id {kind}, lang_pred string, score double, languages map<string, double>")
