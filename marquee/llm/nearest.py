"""Exact search for the vectors with the largest inner products, in metric trees.

With one more component each, all vectors get the same length; then the largest
inner product is the smallest distance, and triangle inequalities hold. Vectors
go to the nearest of a bounded sample of centres, and those of a centre to one or
more M-trees of bounded size. The pages of a tree know their radius and the
distance to their parent's centre, and the entries of a leaf page that to its
own, which rules most of them out without a look at the vectors.

A query first searches one tree near it. Its results bound which other trees can
still hold better ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written

SCALE = 256
MAX_CENTRES = 256
TREE_BYTES = 1 << 22
PAGE_ROWS, FAN_OUT = 256, 16
#: Bounds come from rounded numbers; they may miss by this share.
SLACK = 1e-9
PAGE = np.dtype([("centre", "i4"), ("radius", "f8"), ("to_parent", "f8"), ("start", "i4"), ("stop", "i4"), ("leaf", "?")])


class Tree:
    """An M-tree over whole numbers: ``pages`` whose children are a run of ``pages``, or for leaves a run of ``vectors``.

    ``length`` is at least that of any vector and query. If products can't
    exceed what a float holds exactly, they are computed as floats, which is faster.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, to_centre: np.ndarray, pages: np.ndarray, length: float):
        self.ids, self.to_centre, self.pages, self.length = ids, to_centre, pages, length
        self.vectors = vectors.astype(np.float64 if length**2 < 1 << 53 else np.int64)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, length: float, seed: int = 42) -> Tree:
        """Splits rows by the nearest of a few random ones, until they fit a page."""
        rng = np.random.default_rng(seed)
        points = lengthened(vectors, length)
        order, pages = [], [(0, 0.0, 0.0, 0, 0, False)]
        queue = [(0, np.arange(len(ids)), 0)]
        for page, rows, parent in queue:
            centre = int(rows[0])
            far = distances(points[rows], points[centre])
            to_parent = float(distances(points[[centre]], points[parent])[0])
            if len(rows) <= PAGE_ROWS:
                start = sum(map(len, order))
                order.append(rows)
                pages[page] = (centre, far.max(initial=0.0), to_parent, start, start + len(rows), True)
                continue
            parts = min(FAN_OUT, -(-len(rows) // PAGE_ROWS))
            chosen = rng.choice(rows, parts, replace=False)
            nearest = np.argmax(points[rows] @ points[chosen].T, axis=1)
            groups = [g for i in range(parts) if len(g := rows[nearest == i])]
            if len(groups) == 1:  # all alike
                groups = np.array_split(rows, parts)
            pages[page] = (centre, far.max(), to_parent, len(pages), len(pages) + len(groups), False)
            queue += [(len(pages) + i, group, centre) for i, group in enumerate(groups)]
            pages += [pages[0]] * len(groups)
        table, rows = np.array(pages, PAGE), np.concatenate(order)
        place = np.empty(len(rows), np.int32)
        place[rows] = np.arange(len(rows))
        table["centre"] = place[table["centre"]]
        to_centre = np.empty(len(rows))
        points = points[rows]
        for leaf in table[table["leaf"]]:
            to_centre[leaf["start"] : leaf["stop"]] = distances(points[leaf["start"] : leaf["stop"]], points[leaf["centre"]])
        return cls(ids[rows], vectors[rows], to_centre, table, length)

    def search(self, query: np.ndarray, own: int | None, k: int, least: float = -np.inf) -> tuple[list[tuple[int, int]], int]:
        """The best ``(score, id)`` but for the id ``own``, none below ``least``; and how many products were computed.

        Pages are taken in the order of the best score that they can hold,
        until that is below the k-th best found.
        """
        square = float((query.astype(np.float64) ** 2).sum()) + self.length**2
        slack = SLACK * square
        best: list[tuple[int, int]] = []
        computed = 1

        def limit() -> float:
            return max(least, best[0][0] if len(best) == k else -np.inf) - slack

        def possible(distance: np.ndarray) -> np.ndarray:
            """The largest product at a distance of at least this from the query."""
            return (square - np.maximum(distance, 0) ** 2) / 2

        query = query.astype(self.vectors.dtype)
        root = float(distance_of(self.vectors[self.pages["centre"][:1]] @ query, square)[0])
        heap = [(-np.inf, 0, root)]
        while heap:
            most, page, distance = heappop(heap)
            if -most < limit():
                break
            _, _, _, start, stop, leaf = self.pages[page].item()
            if leaf:
                open_ = possible(np.abs(distance - self.to_centre[start:stop])) >= limit()
                rows = slice(start, stop) if open_.all() else start + np.flatnonzero(open_)
                scores, ids = self.vectors[rows] @ query, self.ids[rows]
                computed += len(ids)
                good = np.flatnonzero(scores >= limit())
                if len(good) > k + 1:  # with the query's own row, more than k can't be needed but for ties
                    good = good[scores[good] >= np.partition(scores[good], -k - 1)[-k - 1]]
                for score, one in zip(scores[good].tolist(), ids[good].tolist()):
                    if one != own and score >= least:
                        (heappushpop if len(best) == k else heappush)(best, (int(score), -one))
                continue
            children = self.pages[start:stop]
            near = possible(np.abs(distance - children["to_parent"]) - children["radius"]) >= limit()
            found, children = np.arange(start, stop)[near], children[near]
            away = distance_of(self.vectors[children["centre"]] @ query, square)
            computed += len(found)
            for bound, child, to_centre in zip(possible(away - children["radius"]).tolist(), found.tolist(), away.tolist()):
                if bound >= limit():
                    heappush(heap, (-bound, child, to_centre))
        return [(score, -one) for score, one in sorted(best, reverse=True)], computed


def lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component, which brings them all to ``length``."""
    floats = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(length**2 - (floats**2).sum(1), 0))
    return np.column_stack([floats, rest])


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1))


def distance_of(products: np.ndarray, square: float) -> np.ndarray:
    """The distance from a query to lengthened vectors, of which the inner products with it are known."""
    return np.sqrt(np.maximum(square - 2 * products.astype(np.float64), 0))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def whole_vectors(rows: DataFrame, column: str, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Vectors that are null or have a component that is null or not finite are
    left out. Shorter ones end in zeros, and have one component at least.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = rows.filter(F.col(column).isNotNull() & finite).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    width = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return written(kept.withColumn("vector", F.concat("vector", zeros)), "vectors")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries``, the ``k`` rows of ``vectors`` with the largest inner products, other than itself.

    Both have ``vec_id`` and ``vector``, whole numbers of one length whose
    products fit 64 bits. Ties go to the smaller id. Returns ``query_id, rank,
    vec_id, score``; fewer rows where there are fewer vectors. Centres are a
    sample of at most ``MAX_CENTRES`` vectors; every vector is in a tree.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total, longest, width = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    longest = max(longest or 0.0, queries.agg(F.max(square)).first()[0] or 0.0)
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = float(np.sqrt(longest))
    tree_rows = max(PAGE_ROWS, TREE_BYTES // (8 * width))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_CENTRES, -(-total // tree_rows))).collect()
    centres = lengthened(np.array([r["vector"] for r in sample], np.int64), length)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = lengthened(matrix(batch["vector"]), length)
                cells = np.argmax(points @ centres.T, axis=1)
                far = distances(points, centres[cells])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32)), pa.array(far)], ["vec_id", "vector", "cell", "far"])

    cells = written(vectors.select("vec_id", "vector").mapInArrow(dealt, "vec_id long, vector array<long>, cell int, far double"), "vector_cells")
    found = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()
    sizes = [(r["cell"], -(-r["n"] // tree_rows)) for r in found]
    radius = np.full(len(centres), -np.inf)
    radius[[r["cell"] for r in found]] = [r["radius"] for r in found]
    parts = F.broadcast(spark.createDataFrame(sizes, "cell int, parts long"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")

    def built(key: tuple, rows: pa.Table) -> pa.Table:
        tree = Tree.build(rows["vec_id"].to_numpy(), matrix(rows["vector"].combine_chunks()), length)
        held = [tree.ids, tree.vectors.astype(np.int64), tree.to_centre, tree.pages]
        return pa.table([[key[0].as_py()], [key[1].as_py()], *([x.tobytes()] for x in held)],
                        pa.schema([("cell", pa.int32()), ("part", pa.int64()), *((n, pa.binary()) for n in ("ids", "vectors", "to_centre", "pages"))]))

    trees = written(cells.join(parts, "cell").select("cell", part, "vec_id", "vector").groupBy("cell", "part").applyInArrow(
        built, "cell int, part long, ids binary, vectors binary, to_centre binary, pages binary"), "vector_trees")

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                asked = matrix(batch["vector"]).astype(np.float64)
                squares = (asked**2).sum(1)[:, None] + length**2
                away = np.sqrt(np.maximum(squares - 2 * asked @ centres[:, :-1].T, 0))
                most = (squares - np.maximum(away - radius, 0) ** 2) / 2 + SLACK * squares
                most[:, np.isinf(radius)] = -np.inf
                first = np.argmin(np.where(np.isinf(radius), np.inf, away), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(first.astype(np.int32)), pa.array(list(most), pa.list_(pa.float64()))], ["query_id", "vector", "cell", "most"])

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").mapInArrow(
        routed, "query_id long, vector array<long>, cell int, most array<double>")
    asked = written(asked.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts"))).drop("parts"), "vector_queries")
    blocks = -(-asked.count() // tree_rows) or 1

    def searched(key: tuple, group: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        tree = Tree(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, width),
                    np.frombuffer(row["to_centre"]), np.frombuffer(row["pages"], PAGE), length)
        hits = []
        for query in row["queries"]:
            least = -np.inf if query["least"] is None else query["least"]
            best, _ = tree.search(np.array(query["vector"], np.int64), query["query_id"], k, least)
            hits += [(query["query_id"], one, score) for score, one in best]
        columns = zip(*hits) if hits else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def search(some: DataFrame) -> DataFrame:
        """Search ``some (cell, part, query_id, vector, least)`` in the trees named, about as many queries at once as a tree has rows."""
        block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
        packed = some.groupBy("cell", "part", block).agg(F.collect_list(F.struct("query_id", "vector", "least")).alias("queries"))
        copies = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return copies.join(packed, ["cell", "part", "block"]).groupBy("cell", "part", "block").applyInArrow(searched, "query_id long, vec_id long, score long")

    near = written(search(asked.withColumn("least", F.lit(None).cast("long"))), "vector_hits")
    known = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    others = asked.withColumnsRenamed({"cell": "near_cell", "part": "near_part"}).join(known, "query_id", "left").select(
        "*", F.posexplode("most").alias("cell", "bound")).filter("bound >= coalesce(least, double('-infinity')) AND bound > double('-infinity')")
    others = others.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    hits = near.unionByName(search(others.filter("cell <> near_cell OR part <> near_part")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
