"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Its sketch holds, for many hash
functions, the least hash value of the set on an exponential scale, cut off
to 16 bits.  Bands of registers that agree make candidates; the similarity
of a candidate pair is estimated from both sketches by maximum likelihood,
and pairs that may reach the threshold are confirmed on the full sets.

Equal sets are one class from the start.  A band bucket compares all its
classes with its first one; only pairs of classes that are still in
different components after that are compared directly.  Large groups of near
copies therefore cost a number of comparisons near their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.llm.text import LOWER, batch_of, find_words, in_tasks, mixed, saved, span_hashes, text_slices, window_hashes

#: At a similarity of 0.8, all bands miss a pair with probability (1 - 0.8**5)**30, under one in 100,000.
BANDS, BAND_SIZE = 30, 5
REGISTERS = BANDS * BAND_SIZE
#: Base of the register scale, rate of the hash values and largest register value.
SCALE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, (REGISTERS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Groups of ids that a broadcast table can name.
ID_GROUPS = 1 << 20
#: Members of a bucket in one fragment, and shingles they have in all; two fragments are compared at a time.
FRAGMENT, FRAGMENT_SHINGLES = 1024, 1 << 20


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles, A to Z in lower case.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    words = find_words(data, bounds)
    hashes = span_hashes(LOWER[data], words.start, words.end)
    grams = {k: window_hashes(hashes, k) for k in range(1, n + 1)}
    ends = np.cumsum(words.per_row)
    sets = []
    for end, count in zip(ends.tolist(), words.per_row.tolist(), strict=True):
        k = min(count, n)
        sets.append(np.unique(grams[k][end - count : end - k + 1]) if k else np.empty(0, np.uint64))
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set."""
    values = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint64)
    scratch = np.empty_like(values)
    for i, (a, b) in enumerate(_FACTORS):
        np.multiply(values, a, out=scratch)
        scratch += b
        least[:, i] = np.minimum.reduceat(scratch, first)
    exponential = -np.log1p(-((least >> np.uint64(11)) + 0.5) / float(1 << 53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets by maximum likelihood, from which register is larger how often.

    ``a`` and ``b`` are rows of registers, the sizes those of the sets.
    """
    more, less = (a > b).sum(axis=-1)[..., None], (a < b).sum(axis=-1)[..., None]
    u = (size_a / (size_a + size_b))[..., None]
    j = np.linspace(0, 1, 101) * np.minimum(u / (1 - u), (1 - u) / u)
    beyond = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)
    p, q = beyond(u - (1 - u) * j), beyond(1 - u - u * j)
    likelihood = more * np.log(p) + less * np.log(q) + (REGISTERS - more - less) * np.log(np.maximum(1 - p - q, 1e-9))
    return np.take_along_axis(j, likelihood.argmax(axis=-1)[..., None], axis=-1)[..., 0]


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs that may reach the threshold: sizes allow it, and the estimate is not six deviations short."""
    t = percent / 100
    near = np.minimum(size_a, size_b) >= t * np.maximum(size_a, size_b) - 1e-9
    deviation = np.sqrt(t * (1 - t) / REGISTERS)
    near &= (a == b).mean(axis=-1) >= t - 7 * deviation
    if near.any():
        least = t - 6 * deviation
        near[near] = estimated_similarity(a[near], b[near], size_a[near], size_b[near]) >= least
    return near


def _registers(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(np.uint16).reshape(-1, REGISTERS)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, size of the shingle set, two hashes that identify the set, and its sketch (null if empty)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            sets = shingle_sets(data, bounds, shingle_words)
            full = [s for s in sets if len(s)]
            found = iter(sketches(full)) if full else iter(())
            yield batch_of(
                doc_id=rows.column(0),
                n=np.array([len(s) for s in sets], np.int64),
                set_a=np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                set_b=np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                sketch=pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_tasks(docs, sketch, f"doc_id {kind}, n bigint, set_a bigint, set_b bigint, sketch binary")


def band_members(classes: DataFrame) -> DataFrame:
    """One row (bucket, id, n) for every band of every class."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            registers = _registers(rows.column("sketch")).reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
            for i in range(BAND_SIZE):
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, i])
            own = pa.array(np.repeat(np.arange(len(key)), BANDS))
            yield batch_of(bucket=key.ravel().view(np.int64), id=rows.column("id").take(own), n=rows.column("n").take(own))

    return in_tasks(classes, band, f"bucket bigint, id {classes.schema['id'].dataType.simpleString()}, n bigint")


def full_sets(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and shingles (sorted 64-bit hashes) of the documents named by the one column of ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(data, bounds, shingle_words)]
            yield batch_of(id=rows.column("doc_id"), shingles=pa.array(sets, pa.binary()))

    wanted = ids.toDF("doc_id").distinct()
    # a table of at most ID_GROUPS numbers spares most other texts the shuffle of the join
    group = F.pmod(F.xxhash64("doc_id"), F.lit(ID_GROUPS))
    near = docs.withColumn("group", group).join(F.broadcast(wanted.select(group.alias("group")).distinct()), "group", "left_semi")
    found = in_tasks(near.drop("group").join(wanted, "doc_id"), collect, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary")
    return saved(found.dropDuplicates(["id"]), "near-duplicate-sets")


def linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets share enough with ``one``."""
    if not others:
        return np.empty(0, bool)
    size = np.array([len(x) for x in others])
    values = np.concatenate(others)
    same = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(same, np.cumsum(size) - size, dtype=np.int64)
    return 100 * shared >= percent * (len(one) + size - shared)


def linked_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the threshold."""
    kind = pairs.schema["a"].dataType.simpleString()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sets = (map(lambda s: np.frombuffer(s.as_py(), np.uint64), rows.column(c)) for c in ("x", "y"))
            keep = [bool(linked(x, [y], percent)[0]) for x, y in zip(*sets, strict=True)]
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = full_sets(pairs.select("a").union(pairs.select("b")), docs, shingle_words)
    x = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return in_tasks(pairs.join(y, "b").join(x, "a"), confirm, f"a {kind}, b {kind}")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (b) of every node (a) that is not that node itself.

    Alternates between joining each node's larger neighbours, and its
    smaller ones, to the least of them, until nothing changes.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = saved(smaller.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: n_shingles, component_id and kept.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest id that
    links lead to, and the document with that id is the one kept.  Null,
    empty and wordless texts have no shingles and are linked with nothing.
    Rows that repeat an id count as copies.  A row whose id is null is linked
    only with documents of the same shingle set, and is not kept.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    every = saved(sketch_documents(docs, shingle_words), "near-duplicate-sketches")
    same = ["n", "set_a", "set_b"]
    grouped = every.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    classes = grouped.where("id IS NOT NULL").join(every.select("doc_id", "sketch"), F.col("id") == F.col("doc_id"))
    classes = saved(classes.dropDuplicates(["id"]).select("id", "n", "sketch"), "near-duplicate-classes")

    members = band_members(classes)
    shared = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared = shared.where("leader < last").drop("last")
    buckets = saved(members.join(shared, "bucket"), "near-duplicate-buckets")

    kind = classes.schema["id"].dataType.simpleString()

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes = [rows.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
            near = likely(_registers(rows.column("s_a")), _registers(rows.column("s_b")), *sizes, percent)
            yield rows.select(["a", "b"]).filter(pa.array(near))

    side = lambda x: classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    # three of the first classes of its buckets at most, so comparisons grow with the classes
    first = buckets.where("id <> leader").groupBy("id").agg(F.min("leader"), F.max("leader"), F.min_by("leader", F.xxhash64("leader")))
    stars = first.select(F.explode(F.array_distinct(F.array(*first.columns[1:]))).alias("a"), F.col("id").alias("b"))
    stars = saved(in_tasks(stars.join(side("b"), "b").join(side("a"), "a"), promising, f"a {kind}, b {kind}"), "near-duplicate-pairs")
    roots = components(linked_pairs(stars, docs, shingle_words, percent))

    more = saved(_links_between_components(buckets, roots, classes, docs, shingle_words, percent), "near-duplicate-links")
    if not more.isEmpty():
        roots = components(roots.union(more))

    found = every.join(grouped, same, "left").join(roots, F.col("id") == F.col("a"), "left")
    component = F.coalesce("b", "id", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component, F.lit(False))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), kept.alias("kept"))


def bucket_tiles(placed: DataFrame) -> DataFrame:
    """Deal the members of each bucket into tiles of two fragments, so that all pairs worth comparing meet.

    ``placed`` has bucket, id, root, n and ``other``, which tells members
    outside the component of the bucket's leader.  These others and the rest
    are split into fragments apart.  Each fragment of others meets every
    fragment after it; the rest are never compared among themselves.  Buckets
    without others have no tiles.
    """
    pieces = lambda own: F.ceil(F.greatest(F.count_if(own) / FRAGMENT, F.sum(F.when(own, F.col("n")).otherwise(0)) / FRAGMENT_SHINGLES)).cast("int")
    sizes = placed.groupBy("bucket").agg(pieces(F.col("other")).alias("first"), pieces(~F.col("other")).alias("rest")).where("first > 0")
    own = F.when(F.col("other"), F.pmod(F.xxhash64("id"), "first")).otherwise(F.col("first") + F.pmod(F.xxhash64("id"), "rest")).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("other"), F.col("first") + F.col("rest")).otherwise(F.col("first")) - 1)
    rows = placed.join(sizes, "bucket").select("bucket", "id", "root", own.alias("own"), F.explode(partners).alias("partner")).where("own <> partner")
    return rows.select("bucket", F.least("own", "partner").alias("one"), F.greatest("own", "partner").alias("two"), "id", "root", "own")


def _likely_partners(key: tuple, table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a tile's first fragment, each with the rows of other components that its sketch may be near to."""
    one, two = (x.as_py() for x in key[1:])
    ids, root, n, own = (table.column(c).to_numpy() for c in ("id", "root", "n", "own"))
    registers = _registers(table.column("sketch").chunk(0))
    for i in np.flatnonzero(own == one):
        # members of one fragment meet each other where it meets the next one
        j = np.flatnonzero((root != root[i]) & ((own == two) | ((two == one + 1) & (ids > ids[i]))))
        yield i, j[likely(np.broadcast_to(registers[i], (len(j), REGISTERS)), registers[j], np.full(len(j), float(n[i])), n[j].astype(float), percent)]


def _links_between_components(
    buckets: DataFrame, roots: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Links between classes that share a bucket and are not in the same component.

    Sketches are compared first, tile by tile; only members that may have a
    link get their full sets, and meet in the same tiles again.  Pairs are
    confirmed where they meet; of a class's links into one component, one is
    returned, which connects as much as all of them.
    """
    kind = classes.schema["id"].dataType.simpleString()
    root = lambda x: roots.select(F.col("a").alias(x), F.col("b").alias(f"{x}_root"))
    placed = buckets.join(root("id"), "id", "left").join(root("leader"), "leader", "left")
    placed = placed.withColumn("root", F.coalesce("id_root", "id")).withColumn("other", F.col("root") != F.coalesce("leader_root", "leader"))
    tiles = bucket_tiles(placed)
    columns = tiles.columns

    def choose(key, table):
        table = table.combine_chunks()
        chosen = np.zeros(len(table), bool)
        for i, j in _likely_partners(key, table, percent):
            chosen[j] = True
            chosen[i] |= len(j) > 0
        return table.select(columns).filter(pa.array(chosen))

    def compare(key, table):
        table = table.combine_chunks()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        root = table.column("root").to_numpy()
        a, b = [], []
        for i, j in _likely_partners(key, table, percent):
            j = j[linked(sets[i], [sets[x] for x in j], percent)]
            b += j[np.unique(root[j], return_index=True)[1]].tolist()
            a += [i] * (len(b) - len(a))
        ids = table.column("id")
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    tile = ["bucket", "one", "two"]
    chosen = saved(tiles.join(classes, "id").groupBy(*tile).applyInArrow(choose, tiles.schema), "near-duplicate-tiles")
    rows = chosen.join(classes, "id").join(full_sets(chosen.select("id"), docs, shingle_words), "id")
    return rows.groupBy(*tile).applyInArrow(compare, f"a {kind}, b {kind}")
