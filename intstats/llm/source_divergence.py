"""How far the sources of each language differ in the terms they use.

Every task folds whole documents into stripes: for each term of a language,
the number of documents that hold it and its count in each source.  Stripes
are spilled when they grow large, merged by term, and the merged stripes give
the divergences: chi-square-like distances between the smoothed term shares
of two sources, and of a source and its whole language.

All arithmetic is in whole numbers.  A term's share of a text collection is
``1 + floor(10**9 * (count + 1) / (all counts + terms))``, and the distance
of share ``p`` from share ``q`` is ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks, saved

#: Bytes of a term, A to Z in lower case; everything else becomes a space.
TERM_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

#: Counts that a task holds in stripes before it spills them.
SPILL_COUNTS = 1 << 19
#: Cells (terms x sources) whose shares are computed at once.
CELLS = 1 << 18

STRIPES = "lang int, term string, documents bigint, sources array<int>, counts array<bigint>"


def _stripe_batch(lang: int, stripes: dict[bytes, dict[int, int]]) -> pa.RecordBatch:
    """Stripes as rows; key -1 of a stripe holds its number of documents."""
    documents = [stripe.pop(-1) for stripe in stripes.values()]
    ends = np.cumsum([0, *map(len, stripes.values())]).astype(np.int32)
    spread = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends), pa.array([x for s in stripes.values() for x in values(s)], kind))
    return batch_of(
        lang=np.full(len(stripes), lang, np.int32),
        term=pa.array(list(stripes), pa.binary()).cast(pa.string()),
        documents=np.array(documents, np.int64),
        sources=spread(dict.keys, pa.int32()),
        counts=spread(dict.values, pa.int64()),
    )


def fold_documents(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]]) -> DataFrame:
    """Stripes of every task: one row per language and term, or several where a task had to spill.

    ``groups`` gives the numbers of each pair of language and source.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[int, dict[bytes, dict[int, int]]] = {}
        held = 0
        for rows in batches:
            for name, source, text in zip(*rows.columns, strict=True):
                lang, group = groups[name.as_py(), source.as_py()]
                own = stripes.setdefault(lang, {})
                for term, n in Counter(text.as_buffer().to_pybytes().translate(TERM_BYTES).split()).items():
                    stripe = own.get(term)
                    if stripe is None:
                        stripe = own[term] = {-1: 0}
                    stripe[-1] += 1
                    if group in stripe:
                        stripe[group] += n
                    else:
                        stripe[group] = n
                        held += 1
                if held >= SPILL_COUNTS:
                    yield from (_stripe_batch(k, v) for k, v in stripes.items() if v)
                    stripes, held = {}, 0
        yield from (_stripe_batch(k, v) for k, v in stripes.items() if v)

    return in_tasks(docs.select("lang", "source", "text"), fold, STRIPES)


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add up neighbouring stripes of the same language and term."""
    lang, term = rows.column("lang").to_numpy(), rows.column("term")
    new = np.ones(len(rows), bool)
    new[1:] = (lang[1:] != lang[:-1]) | pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    owner = np.repeat(np.cumsum(new) - 1, pc.list_value_length(rows.column("sources")).to_numpy())
    sources, counts = (rows.column(c).flatten().to_numpy() for c in ("sources", "counts"))
    order = np.lexsort((sources, owner))
    owner, sources = owner[order], sources[order]
    start = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (sources[1:] != sources[:-1])])
    ends = pa.array(np.searchsorted(owner[start], np.arange(len(first) + 1)).astype(np.int32))
    return batch_of(
        lang=lang[first],
        term=term.take(pa.array(first)),
        documents=np.add.reduceat(rows.column("documents").to_numpy(), first),
        sources=pa.ListArray.from_arrays(ends, pa.array(sources[start])),
        counts=pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(counts[order], start))),
    )


def merge_stripes(stripes: DataFrame, least_documents: int) -> DataFrame:
    """One stripe per language and term, of the terms in ``least_documents`` documents or more.

    Each task gets its terms in order, so it holds one batch of stripes and
    the last term of the batch before, however often a term was spilled.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for rows in batches:
            if not len(rows):
                continue
            if last is not None:
                rows = pa.Table.from_batches([last, rows.cast(last.schema)]).combine_chunks().to_batches()[0]
            rows = _merged(rows)
            last = rows.slice(len(rows) - 1)
            rows = rows.slice(0, len(rows) - 1)
            yield rows.filter(pc.greater_equal(rows.column("documents"), least_documents))
        if last is not None:
            yield last.filter(pc.greater_equal(last.column("documents"), least_documents))

    dealt = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return in_tasks(dealt, merge, STRIPES)


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / total)``, by long division in steps that fit 64 bits (``total`` < 9 * 10**15)."""
    quotient, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return 1 + quotient


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``; shares are below 2**31, so the squares fit 64 bits."""
    return (p - q) ** 2 // q


def stripe_distances(stripes: DataFrame, terms: dict[int, int], sizes: dict[int, dict[int, int]]) -> DataFrame:
    """Distances that merged stripes give: ``source, other, term, value``, the sources by number.

    A row with a term says how far the source's share of it lies above that of
    the whole language.  A row with another source has the distances from it,
    summed over the terms that one task read.  ``terms`` has the number of
    terms of each language, ``sizes`` the counts of each of its sources.  A
    task holds one number for each pair of sources of a language, as many as
    the result has rows.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {}
        for rows in batches:
            for lang in np.unique(rows.column("lang").to_numpy()).tolist():
                own = rows.filter(pc.equal(rows.column("lang"), lang))
                groups = np.array(sorted(sizes[lang]), np.int32)
                size = np.array([sizes[lang][g] for g in groups.tolist()])
                sums = pairs.setdefault(lang, np.zeros((len(groups), len(groups)), np.int64))
                step = max(1, CELLS // len(groups))
                for block in (own.slice(i, step) for i in range(0, len(own), step)):
                    counts = np.zeros((len(block), len(groups)), np.int64)
                    at = np.repeat(np.arange(len(block)), pc.list_value_length(block.column("sources")).to_numpy())
                    counts[at, np.searchsorted(groups, block.column("sources").flatten())] = block.column("counts").flatten()
                    p = shares(counts, size + terms[lang])
                    for i in range(len(groups)):
                        sums[i] += distances(p[:, i : i + 1], p).sum(axis=0)
                    q = shares(counts.sum(axis=1), int(size.sum()) + terms[lang])
                    term, source = np.nonzero((counts > 0) & (p > q[:, None]))
                    yield batch_of(
                        source=groups[source],
                        other=pa.nulls(len(term), pa.int32()),
                        term=block.column("term").take(pa.array(term)),
                        value=distances(p[term, source], q[term]),
                    )
        for lang, sums in pairs.items():
            groups = np.array(sorted(sizes[lang]), np.int32)
            n = len(groups)
            yield batch_of(source=np.repeat(groups, n), other=np.tile(groups, n), term=pa.nulls(n * n, pa.string()), value=sums.ravel())

    return in_tasks(stripes, emit, "source int, other int, term string, value bigint")


def source_divergences(docs: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of each language apart.

    Part ``pair`` has the distance from every other source of the language,
    part ``term`` the ``most_terms`` terms whose share lies furthest above
    that of the whole language.  Ranks count from 1, by falling value and then
    by item.  A language's terms are those in ``least_documents`` of its
    documents or more.

    A null text, language or source counts as empty.  Every language and
    source that occurs has its pairs, with distances of 0 where the language
    has no terms.  Each repeated row counts as a document of its own.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # sources are few, as the result has a row for each pair of them
    names = sorted((r.lang, r.source) for r in docs.select("lang", "source").distinct().collect())
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in names}))}
    numbers = {name: (langs[name[0]], i) for i, name in enumerate(names)}

    stripes = saved(merge_stripes(fold_documents(docs, numbers), least_documents), "term-stripes")
    terms = dict.fromkeys(langs.values(), 0) | {r.lang: r["count"] for r in stripes.groupBy("lang").count().collect()}
    sizes = {lang: {} for lang in langs.values()}
    for lang, group in numbers.values():
        sizes[lang][group] = 0
    counted = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    for r in counted.groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("size")).collect():
        sizes[r.lang][r.source] = r.size
    found = saved(stripe_distances(stripes, terms, sizes), "term-distances")

    groups = spark.createDataFrame([(i, *name) for i, name in enumerate(names)], "number int, lang string, source string")
    named = groups.select(F.col("number").alias("source_number"), "lang", "source")
    order = Window.partitionBy("source_number").orderBy(F.desc("value"), "item")
    top = found.where("term IS NOT NULL").select(F.col("source").alias("source_number"), F.col("term").alias("item"), "value")
    top = top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms).join(named, "source_number")

    sums = found.where("term IS NULL").groupBy(F.col("source").alias("source_number"), F.col("other").alias("number")).agg(F.sum("value").alias("value"))
    others = groups.select("number", "lang", F.col("source").alias("item"))
    pairs = named.join(others, "lang").where("source_number <> number").join(sums, ["source_number", "number"], "left")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0))).withColumn("rank", F.row_number().over(order))
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(top, "term"))
