"""Nearest neighbours by inner product from balanced posting lists.

Vectors are clustered into lists of like size. A vector near the boundary of
several clusters is put into each of their lists. The centroids are linked into
a graph that is held in memory and followed towards a query to find its nearest
lists. Those not much farther than the last one it needs are searched in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabguard.llm.storage import saved
from tabguard.sources.tables import read_table

NEAREST = 20
QUERY_EVERY = 20
#: Vectors that the clusters are fitted on, most clusters (about), and vectors for each cluster.
SAMPLE, MOST_LISTS, LIST_SIZE = 65_536, 16_384, 256
#: A vector is put into at most so many lists, whose centroids are at most so many times as far as its nearest.
COPIES, COPY_RATIO = 8, 1.3
#: A query searches lists whose centroids are at most so many times as far as the last one it needs, and so many at least.
SEARCH_RATIO, LEAST_SEARCHED = 1.15, 48
#: Lists that the graph is first asked for. A query that needs more asks again for four times as many.
REACH = 96
#: Near centroids among which the links of a centroid are chosen.
LINK_CHOICE = 48
#: Vectors that are put into lists at once, and queries whose lists are given out at once.
PLACED, ASKED = 256, 64
#: Vectors or queries of one list that meet in one task.
BLOCK = 20_000


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _clusters(points: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """Means of clusters of at most ``most`` points, made by splitting larger ones again and again."""
    left, means = [np.arange(len(points))], []
    while left:
        rows = left.pop()
        own = _split(points[rows], min(16, -(-len(rows) // most)), rng)
        parts = [rows[own == c] for c in np.unique(own)]
        if len(parts) == 1:
            means.append(points[rows].mean(axis=0))
        else:
            left += parts
    return np.array(means)


def _split(points: np.ndarray, parts: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """A cluster for each point, out of ``parts`` of like size."""
    own = np.zeros(len(points), dtype=np.int64)
    if parts < 2:
        return own
    centroids = points[rng.choice(len(points), parts, replace=False)]
    sizes = np.full(parts, len(points) / parts)
    for _ in range(steps):
        # A cluster over the mean size counts as farther away, so sizes draw level.
        own = (_distances(points, centroids) * (sizes / sizes.mean()) ** 0.1).argmin(axis=1)
        sizes = np.bincount(own, minlength=parts).astype(float)
        sums = (own == np.arange(parts)[:, None]).astype(float) @ points
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        sizes = np.maximum(sizes, 1)
    return own


@dataclass
class CentroidGraph:
    """Centroids and links between them, over which those nearest to a point are found.

    A centroid is linked to near ones in different directions: a link is left
    out if another one leads closer to its end. So a tight group has links to
    its surroundings too. All links go both ways, and a ring through all
    centroids connects whatever else would lie apart. Searches start from
    centroids that are far from each other, so that every region has one.
    """

    centroids: np.ndarray
    entries: np.ndarray
    #: The links of centroid i are ``ends[first[i] : first[i + 1]]``.
    first: np.ndarray
    ends: np.ndarray

    @classmethod
    def link(cls, centroids: np.ndarray, rng: np.random.Generator) -> CentroidGraph:
        n = len(centroids)
        choice = min(LINK_CHOICE, n - 1)
        ring = rng.permutation(n)
        pairs = [ring * n + np.roll(ring, 1)]
        for at in range(0, n if choice else 0, 256):
            ways = _distances(centroids[at : at + 256], centroids)
            ways[np.arange(len(ways)), np.arange(at, at + len(ways))] = np.inf
            near = np.argpartition(ways, choice - 1, axis=1)[:, :choice]
            near = np.take_along_axis(near, np.take_along_axis(ways, near, axis=1).argsort(axis=1), axis=1)
            ways, ends = np.take_along_axis(ways, near, axis=1), centroids[near]
            squares = (ends**2).sum(axis=2)
            among = squares[:, :, None] + squares[:, None] - 2 * ends @ ends.transpose(0, 2, 1)
            kept = np.zeros(near.shape, dtype=bool)
            for j in range(choice):
                kept[:, j] = ~((among[:, j] < ways[:, j, None] ** 2) & kept).any(axis=1)
            row, column = np.nonzero(kept)
            pairs.append((at + row) * n + near[row, column])
        start, end = np.divmod(np.concatenate(pairs), n)
        start, end = np.divmod(np.unique(np.concatenate([start * n + end, end * n + start])), n)
        # Each entry is the centroid farthest from all entries before it.
        entries, nearest = [0], _distances(centroids, centroids[:1])[:, 0]
        while len(entries) < min(n, max(64, 2 * int(n**0.5))):
            entries.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(centroids, centroids[entries[-1:]])[:, 0])
            nearest[entries] = -1
        return cls(centroids, np.array(entries), np.searchsorted(start, np.arange(n + 1)), end)

    def _ways(self, points: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.empty(len(row))
        for i in range(0, len(row), 1 << 15):
            part = slice(i, i + (1 << 15))
            out[part] = np.sqrt(((points[row[part]] - self.centroids[at[part]]) ** 2).sum(axis=1))
        return out

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, and their distances, nearest first.

        The links of the nearest ones known are followed until they lead to
        none that is nearer. All centroids are found if ``width`` is their number.
        """
        n, k = len(points), len(self.centroids)
        row, at = np.repeat(np.arange(n), len(self.entries)), np.tile(self.entries, n)
        seen = np.zeros((n, k), dtype=bool)
        seen[row, at] = True
        ways, followed = self._ways(points, row, at), np.zeros(len(row), dtype=bool)
        while True:
            order = np.lexsort((at, ways, row))
            place = np.arange(len(row)) - np.searchsorted(row[order], np.arange(n))[row[order]]
            order = order[place < width]
            row, at, ways, followed = row[order], at[order], ways[order], followed[order]
            if followed.all():
                return at.reshape(n, -1), ways.reshape(n, -1)
            origin, start = row[~followed], at[~followed]
            links = self.first[start + 1] - self.first[start]
            step = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
            to, origin = self.ends[np.repeat(self.first[start], links) + step], np.repeat(origin, links)
            fresh = ~seen[origin, to]
            origin, to = np.divmod(np.unique(origin[fresh] * k + to[fresh]), k)
            seen[origin, to] = True
            followed = np.concatenate([np.ones(len(row), dtype=bool), np.zeros(len(to), dtype=bool)])
            ways = np.concatenate([ways, self._ways(points, origin, to)])
            row, at = np.concatenate([row, origin]), np.concatenate([at, to])


@dataclass
class Lists:
    """The graph of the lists' centroids, which are never more than the ``SAMPLE`` vectors they are fitted on.

    Vectors get one more component that makes all of them as long as the
    longest, so that the nearest by distance is the one with the largest inner
    product.
    """

    graph: CentroidGraph
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, longest: float) -> Lists:
        rng = np.random.default_rng(7)
        centroids = _clusters(cls.lift(sample, longest), -(-len(sample) // lists), rng)
        return cls(CentroidGraph.link(centroids, rng), longest)

    def __len__(self) -> int:
        return len(self.graph.centroids)

    @staticmethod
    def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and list of every copy of the ``vectors``, and whether it is the one in the nearest list."""
        near, ways = (found[:, :COPIES] for found in self.graph.nearest(self.lift(vectors, self.longest), min(2 * COPIES, len(self))))
        found = np.nonzero(ways <= COPY_RATIO * ways[:, :1] + 1e-12)
        return found[0], near[found], found[1] == 0

    def search(self, queries: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list for every list that one of the ``queries`` needs.

        ``sizes`` has the number of vectors whose nearest list each one is, so
        copies don't count. One more than the nearest are needed, as the query
        itself may be among them. If all lists hold fewer, all are searched.
        """
        lengths = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        points = np.pad(queries / lengths * self.longest, ((0, 0), (0, 1)))
        left, width, rows, lists = np.arange(len(points)), min(REACH, len(self)), [], []
        while len(left):
            near, ways = self.graph.nearest(points[left], width)
            short = (np.cumsum(sizes[near], axis=1) <= NEAREST).sum(axis=1)
            last = np.take_along_axis(ways, np.minimum(short, width - 1)[:, None], axis=1)
            enough = (short < width) | (width == len(self))
            row, column = np.nonzero(((ways <= SEARCH_RATIO * last + 1e-12) | (np.arange(width) < LEAST_SEARCHED)) & enough[:, None])
            rows.append(left[row])
            lists.append(near[row, column])
            left, width = left[~enough], min(4 * width, len(self))
        return np.concatenate(rows), np.concatenate(lists)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (double) of the vectors that take part.

    Null, zero and empty vectors and those with a null or non-finite component
    do not, nor do rows without an id or vectors of another length than most.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best_in_block(_, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The nearest of a block's vectors for each of its queries, with scores that don't depend on the block."""
    out = []
    if len(queries) and len(vectors):
        ids, points, asked = vectors["vec_id"].to_numpy(), _stack(vectors["vector"]), _stack(queries["vector"])
        for at in range(0, len(asked), 256):
            scores = asked[at : at + 256] @ points.T
            for query_id, query, row in zip(queries["query_id"].to_numpy()[at : at + 256], asked[at : at + 256], scores):
                row[ids == query_id] = -np.inf
                k = min(NEAREST, len(row))
                # All that may be tied with the last one, whatever the rounding of the product.
                least = np.partition(row, -k)[-k]
                near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
                exact = (points[near] * query).sum(axis=1)
                order = np.lexsort((ids[near], -exact))[:NEAREST]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the nearest of ``vectors`` to each of ``queries``.

    Both have ``vec_id`` and ``vector``, as from :func:`usable_vectors`. A
    vector is no neighbour of the query with its own id. Ties go to the smaller
    id. Repeated rows count once.
    """
    spark = vectors.sparkSession
    # Of equal vectors only the first few ids can be among the nearest, and one more for a query's own.
    among_equals = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.dropDuplicates(["vec_id", "vector"]).withColumn("place", F.row_number().over(among_equals)).where(F.col("place") <= NEAREST + 1)
    vectors = saved(vectors.drop("place"), "vectors")
    n, longest = vectors.agg(F.count("*"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    lists = spark.sparkContext.broadcast(Lists.fit(_stack(sample["vector"]), min(MOST_LISTS, -(-n // LIST_SIZE)), longest))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PLACED):
                part = batch.iloc[at : at + PLACED]
                rows, found, nearest = lists.value.place(_stack(part["vector"]))
                yield part.iloc[rows].assign(list=found, nearest=nearest)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ASKED):
                part = batch.iloc[at : at + ASKED]
                rows, found = lists.value.search(_stack(part["vector"]), sizes)
                yield part.iloc[rows].assign(list=found)

    posted = saved(vectors.mapInPandas(place, "vec_id long, vector array<double>, list long, nearest boolean"), "posting_lists")
    # An id with several vectors counts once.
    held = posted.where("nearest").groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect()
    sizes = np.zeros(len(lists.value), dtype=np.int64)
    sizes[[r["list"] for r in held]] = [r["count"] for r in held]
    asked = saved(
        queries.dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector").mapInPandas(search, "query_id long, vector array<double>, list long"),
        "list_queries",
    )
    # A large list is cut into blocks of vectors and of queries, and each pair of blocks meets in a task of its own.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cuts = F.broadcast(blocks(posted, "v").join(blocks(asked, "q"), "list"))
    spread = lambda other: F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int").alias(f"{n}_block")
    left = asked.join(cuts, "list").select("list", "query_id", "vector", own("query_id", "q"), spread("v"))
    right = posted.join(cuts, "list").select("list", "vec_id", "vector", own("vec_id", "v"), spread("q"))
    keys = ["list", "q_block", "v_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_best_in_block, "query_id long, vec_id long, score double")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth one, among all."""
    vectors = usable_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
