"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into regions by their nearest centre.  A query searches its
own region first, and then only the regions whose radius allows a product as
high as its k-th score so far.  In a task, one tree indexes a block of a
region and one a group of queries.  Pairs of nodes are walked from the roots;
a pair is left out when the largest product its covering radii allow is below
the worst k-th score of the query node.

How much is left out depends on the vectors: much where they form clusters,
nothing where they point in all directions alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks, saved

#: Vectors in one block; a larger region has several.
BLOCK = 8192
#: Regions at most, so that finding the nearest centre stays cheap.
REGIONS = 1024
QUERY_GROUP = 1024
LEAF = 64


class Node:
    """Points within ``radius`` of ``centre``; a leaf has no children."""

    __slots__ = ("centre", "children", "norm", "points", "radius")

    def __init__(self, vectors: np.ndarray, points: np.ndarray, centre: np.ndarray):
        self.points, self.centre, self.children = points, centre, []
        distance = np.sqrt(((vectors[points] - centre) ** 2).sum(axis=1))
        self.radius, self.norm = float(distance.max()), float(np.sqrt(centre @ centre))
        if len(points) <= LEAF or self.radius == 0:
            return
        # every child covers what lies within half this radius of its centre; points far from all others stay together
        # (once many were found far from all others, the rest hardly forms clusters, and looking on would take quadratic time)
        scattered, enough = [], len(points) ** 0.5
        while len(points) and len(scattered) < enough:
            near = distance <= self.radius / 2
            if near.sum() > LEAF // 8:
                self.children.append(Node(vectors, points[near], centre))
            else:
                scattered.append(points[near])
            points, distance = points[~near], distance[~near]
            if len(points):
                centre = vectors[points[distance.argmax()]]
                distance = np.sqrt(((vectors[points] - centre) ** 2).sum(axis=1))
        rest = np.concatenate([*scattered, points])
        for i in range(0, len(rest), LEAF):
            self.children.append(Node(vectors, rest[i : i + LEAF], vectors[rest[i : i + LEAF]].mean(axis=0)))


class Search:
    """The best ``k`` ids for each query, smaller ids first among equal scores.

    An id with several vectors counts once, with the best of them.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids, self.k = vectors[order], ids[order], k
        #: position of the first vector of each one's id, which stands for the id
        self.first = np.searchsorted(self.ids, self.ids)
        self.repeats = bool((self.ids[1:] == self.ids[:-1]).any())
        self.root = Node(self.vectors, np.arange(len(ids)), self.vectors.mean(axis=0))
        #: products computed so far
        self.compared = 0

    def best(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores (minus infinity where there are fewer than k) and positions, best first.

        ``own`` has each query's id, which it never finds.  Scores below a
        query's ``least`` are of no use to it and may be missing.
        """
        self.queries, self.own, self.least = queries, own, least
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), len(self.ids))
        walk = [(Node(queries, np.arange(len(queries)), queries.mean(axis=0)), self.root)]
        while walk:
            q, r = walk.pop()
            most = q.centre @ r.centre + q.radius * r.norm + r.radius * q.norm + q.radius * r.radius
            if most * (1 + 1e-12) + 1e-6 < np.maximum(self.scores[q.points, -1], least[q.points]).min():
                continue
            if not q.children and not r.children:
                self._compare(q.points, r)
            elif r.children and (not q.children or r.radius >= q.radius):
                walk += [(q, child) for child in sorted(r.children, key=lambda c: q.centre @ c.centre)]
            else:
                walk += [(child, r) for child in q.children]
        return self.scores, self.found

    def _compare(self, rows: np.ndarray, r: Node) -> None:
        # of equal vectors, only the smallest ids can be among the best (one more, as a query leaves out itself)
        points = r.points
        if not r.radius:
            points = np.sort(points)
            points = points[np.unique(self.first[points], return_index=True)[1][: self.k + 1]]
        scores = self.queries[rows] @ self.vectors[points].T
        self.compared += scores.size
        scores[self.own[rows][:, None] == self.ids[points]] = -np.inf
        worth = (scores >= np.maximum(self.scores[rows, -1], self.least[rows])[:, None]).any(axis=1)
        rows = rows[worth]
        scores = np.hstack([self.scores[rows], scores[worth]])
        found = np.hstack([self.found[rows], np.broadcast_to(self.first[points], (len(rows), len(points)))])
        if self.repeats:
            order = np.lexsort((-scores, found), axis=1)
            scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
            scores[:, 1:][found[:, 1:] == found[:, :-1]] = -np.inf
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.found[rows] = np.take_along_axis(found, order, axis=1)


#: Columns that say which block a row is in.
PLACE = ("width", "region", "part")


class Region(NamedTuple):
    """Vectors within ``radius`` of ``centre``, in so many blocks."""

    centre: np.ndarray
    radius: float
    blocks: int


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)


def _without_repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Leave out rows with the id and the vector of the row before."""
    ids, vectors = rows.column("id").to_numpy(), _vectors(rows)
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    again = np.flatnonzero(~new)
    new[again] = (vectors[again] != vectors[again - 1]).any(axis=1)
    return rows if new.all() else rows.filter(pa.array(new))


def nearest_regions(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Every row with the region of its nearest centre, and the distance from it."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            rows = batch.filter(pa.array(widths == width))
            vectors, own = _vectors(rows), centres[width]
            region = ((own**2).sum(axis=1) - 2 * vectors @ own.T).argmin(axis=1)
            columns = dict(zip(rows.schema.names, rows.columns, strict=True))
            yield batch_of(**columns, region=region.astype(np.int32), distance=np.sqrt(((vectors - own[region]) ** 2).sum(axis=1)))


def other_regions(batches: Iterator[pa.RecordBatch], regions: dict[tuple[int, int], Region]) -> Iterator[pa.RecordBatch]:
    """A row for every query and block, outside the query's own region, that can hold a score of its ``least`` or more."""
    for batch in batches:
        widths, home, least = (batch.column(c).to_numpy() for c in ("width", "region", "least"))
        for (width, number), region in regions.items():
            mine = np.flatnonzero((widths == width) & (home != number))
            if not len(mine):
                continue
            rows = batch.take(pa.array(mine))
            vectors = _vectors(rows)
            most = vectors @ region.centre + np.sqrt((vectors**2).sum(axis=1)) * region.radius
            rows = rows.filter(pa.array(most * (1 + 1e-12) + 1e-6 >= least[mine]))
            columns = {c: rows.column(c) for c in ("id", "vector", "width", "least")}
            for part in range(region.blocks if rows.num_rows else 0):
                yield batch_of(**columns, region=np.full(rows.num_rows, number, np.int32), part=np.full(rows.num_rows, part, np.int32))


def search_block(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each block; a block's vectors come before its queries."""
    block, parts, search = None, [], None
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in (*PLACE, "asks")])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if tuple(key[:3, start]) != block:
                block, parts, search = tuple(key[:3, start]), [], None
            rows = _without_repeats(batch.slice(start, end - start))
            if not key[3, start]:
                parts.append((_vectors(rows), rows.column("id").to_numpy()))
                continue
            if search is None and parts:
                search = Search(*map(np.concatenate, zip(*parts, strict=True)), k)
            for i in range(0, rows.num_rows if search else 0, QUERY_GROUP):
                group = rows.slice(i, QUERY_GROUP)
                own, least = group.column("id").to_numpy(), group.column("least").to_numpy()
                scores, found = search.best(_vectors(group), own, least)
                q, rank = np.nonzero(np.isfinite(scores) & (scores >= least[:, None]))
                yield batch_of(query_id=own[q], vec_id=search.ids[found[q, rank]], score=scores[q, rank].astype(np.int64))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Vectors count in 256ths, rounded down, so products are whole numbers
    (exact up to 2**53).  Returns query_id, rank, vec_id and score; equal
    scores go to the smaller id.  Rows with a null id, a null or empty
    vector, or a component that is null or not finite take no part; vectors
    of different lengths do not meet; rows with the query's id are left out.
    An id counts once in a result: repeated rows change nothing, and of an
    id's different vectors the one with the highest product counts.
    """
    v = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.where(usable).select(
        F.col(id_column).cast("bigint").alias("id"), whole.alias("vector"), F.size(v).alias("width"), F.coalesce(is_query, F.lit(False)).alias("q")
    )
    dealt, regions = _deal(rows)
    columns = ["id", "vector", *PLACE, "least"]
    nothing = F.lit(float("-inf"))
    parts = F.broadcast(regions.select("width", "region", "blocks"))  # one row for each region
    placed = dealt.join(parts, ["width", "region"])
    searched = placed.withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("least", nothing).select(columns)

    def search(asked: DataFrame, name: str) -> DataFrame:
        both = searched.withColumn("asks", F.lit(0)).union(asked.select(columns).withColumn("asks", F.lit(1)))
        both = both.repartition(*PLACE).sortWithinPartitions(*PLACE, "asks", "id", "vector")
        return saved(in_tasks(both, lambda batches: search_block(batches, k), "query_id bigint, vec_id bigint, score bigint"), name)

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        scores = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    at_home = placed.where("q").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))).withColumn("least", nothing)
    found = search(at_home, "top-products-at-home")
    worst = ranked(found).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    asking = dealt.where("q").join(worst, "id", "left").withColumn("least", F.coalesce("least", nothing))
    known = {(r["width"], r["region"]): Region(np.array(r["centre"]), r["radius"], r["blocks"]) for r in regions.collect()}
    away = in_tasks(asking, lambda b: other_regions(b, known), "id bigint, vector array<double>, width int, least double, region int, part int")
    return ranked(found.union(search(away, "top-products-away"))).select("query_id", "rank", "vec_id", "score")


def _deal(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the region each is in, and the regions: width, region, blocks, radius and centre.

    Centres are different vectors chosen by their hashes, so rows that repeat
    have no more say than others.  At most ``REGIONS`` of them are collected,
    and one for every length of vector.
    """
    wanted = min(REGIONS, max(1, -(-rows.count() // BLOCK)))
    hashed = F.xxhash64("vector")
    least = rows.groupBy("width", F.pmod(hashed, F.lit(wanted)).alias("slot")).agg(F.min(hashed).alias("hash"))
    least = least.orderBy("slot", "width").limit(wanted).select("hash")
    chosen = rows.withColumn("hash", hashed).join(F.broadcast(least), "hash", "left_semi").select("width", "vector").distinct()
    centres: dict[int, list[list[float]]] = {r["width"]: [] for r in rows.select("width").distinct().collect()}
    for row in sorted(chosen.collect()):
        centres[row["width"]].append(row["vector"])
    # a length without a vector among those chosen has one region around zero
    arrays = {width: np.array(own or [[0.0] * width]) for width, own in centres.items()}
    dealt = in_tasks(rows, lambda b: nearest_regions(b, arrays), "id bigint, vector array<double>, width int, q boolean, region int, distance double")
    dealt = saved(dealt, "vector-regions")
    sizes = dealt.groupBy("width", "region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max("distance").alias("radius")).collect()
    table = [(r["width"], r["region"], r["blocks"], r["radius"], arrays[r["width"]][r["region"]].tolist()) for r in sizes]
    return dealt, rows.sparkSession.createDataFrame(table, "width int, region int, blocks int, radius double, centre array<double>")
