"""Exact search for the vectors with the largest inner products.

The vectors are dealt to shards of bounded size and each shard becomes a KD-tree: nodes are
split at the median of their widest axis and carry a tight bounding box. A box gives an upper
bound for the inner product of a query with anything inside. A task takes some queries through
every shard: it opens the most promising box first and stops when no box can beat the k-th best
score found so far, which goes along from shard to shard.

Scores are whole numbers, so equal ones are true ties; the smaller id goes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.llm.batches import passing, stored
from ridership.llm.shared_files import open_file

#: Vectors in a shard and in a leaf, and queries that go through the shards together.
SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERY_ROWS = 512
#: Vector components are multiplied by this and rounded down.
SCALE = 1024
#: Columns of a node before its box: smallest id, first child (0 for a leaf), first and last vector.
_LEAST, _CHILD, _FIRST, _LAST, _BOX = range(5)


def whole_vectors(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors as integers, a row each. Shorter vectors are filled with zeros.
    Vectors so large that a score might not fit into 64 bits are left out."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    fits = np.abs(out).max(axis=1, initial=0) < np.sqrt(2.0**63 / np.maximum(lengths, 1))
    return ids.to_numpy(zero_copy_only=False)[fits], out[fits].astype(np.int64)


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the tree over some vectors, and the order in which the leaves hold them."""
    order = np.argsort(ids, kind="stable")
    spans, nodes = [(0, len(ids))], []
    for first, last in spans:  # grows while nodes are split
        members = order[first:last]
        own = vectors[members]
        low, high = own.min(axis=0), own.max(axis=0)
        child = 0
        if last - first > LEAF_ROWS:
            child, middle = len(spans), (first + last) // 2
            if len(low):  # equal vectors keep the order of their ids
                order[first:last] = members[np.argsort(own[:, np.argmax(high - low)], kind="stable")]
            spans += [(first, middle), (middle, last)]
        nodes.append([ids[members].min(), child, first, last, *low, *high])
    return np.array(nodes, dtype=np.int64), order


def index_vectors(vectors: DataFrame) -> DataFrame:
    """One row per shard with its tree, to be stored as Parquet."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa_schema)
        for first in range(0, len(rows), SHARD_ROWS):
            part = rows.slice(first, SHARD_ROWS).combine_chunks()
            ids, own = whole_vectors(*(part.column(i).combine_chunks() for i in (0, 1)))
            if len(ids):
                nodes, order = build_tree(ids, own)
                small = np.int32 if np.abs(own).max(initial=0) < 2**31 else np.int64
                row = [nodes.tobytes(), ids[order].tobytes(), own[order].astype(small).tobytes()]
                yield pa.record_batch([pa.array([own.shape[1]], pa.int32()), *(pa.array([x], pa.binary()) for x in row)], names=["size", "nodes", "ids", "vectors"])

    pa_schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return vectors.repartition(shards).mapInArrow(build, "size int, nodes binary, ids binary, vectors binary")


def _fitted(queries: np.ndarray, size: int) -> np.ndarray:
    """The queries cut or filled with zeros to the length of a shard's vectors."""
    out = np.zeros((len(queries), size), dtype=np.int64)
    common = min(size, queries.shape[1])
    out[:, :common] = queries[:, :common]
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of integer matrices, in floating point where that is exact too."""
    if len(b) * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**52:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64)


class Search:
    """The best ``k`` vectors of each query so far, as (score, -id) from the best down."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids.tolist(), queries, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.ids]

    def visit(self, file: pq.ParquetFile, group: int) -> None:
        """Takes the queries through the shards of one row group. Vectors are read only if a
        query needs them."""
        for row, (size, packed) in enumerate(zip(*(c.to_pylist() for c in file.read_row_group(group, ["size", "nodes"]).columns), strict=True)):
            nodes = np.frombuffer(packed, dtype=np.int64).reshape(-1, _BOX + 2 * size)
            queries = _fitted(self.queries, size)
            low, high = nodes[:, _BOX : _BOX + size].T, nodes[:, _BOX + size :].T
            bounds = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
            least = int(nodes[0, _LEAST])
            open_ones = [i for i, best in enumerate(self.best) if len(best) < self.k or (int(bounds[i, 0]), -least) > best[-1]]
            if open_ones:
                ids, vectors = (c[row].as_py() for c in file.read_row_group(group, ["ids", "vectors"]).columns)
                ids = np.frombuffer(ids, dtype=np.int64)
                kind = np.int64 if size and len(vectors) == 8 * size * len(ids) else np.int32
                self._search(nodes, bounds, queries, open_ones, ids, np.frombuffer(vectors, dtype=kind).reshape(len(ids), size))

    def _search(self, nodes: np.ndarray, bounds: np.ndarray, queries: np.ndarray, chosen: list[int], ids: np.ndarray, vectors: np.ndarray) -> None:
        exact = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) < 2**52
        vectors, queries = (x.astype(np.float64 if exact else np.int64) for x in (vectors, queries))
        least, child, first, last = (nodes[:, c].tolist() for c in (_LEAST, _CHILD, _FIRST, _LAST))
        for i in chosen:
            bound, best, query, own = bounds[i].tolist(), self.best[i], queries[i], self.ids[i]
            waiting = [(-bound[0], least[0], 0)]
            while waiting:
                above, smallest, node = heappop(waiting)
                full = len(best) == self.k
                if full and (-above, -smallest) <= best[-1]:
                    break  # nor can any box that is still waiting
                if child[node]:
                    for below in (child[node], child[node] + 1):
                        heappush(waiting, (-bound[below], least[below], below))
                    continue
                scores = vectors[first[node] : last[node]] @ query
                near = np.flatnonzero(scores >= best[-1][0]) if full else np.arange(len(scores))
                if len(near):
                    there = ids[first[node] : last[node]][near]
                    near, there = near[there != own], there[there != own]
                    top = np.lexsort((there, -scores[near]))[: self.k]
                    best = sorted([*best, *zip(map(int, scores[near[top]]), (-there[top]).tolist(), strict=True)], reverse=True)[: self.k]
            self.best[i] = best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): per query the ``k`` vectors of largest inner product.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A row with the
    query's own id is no candidate. Rows with a null id, a null vector, or a null or non-finite
    component take no part, nor do vectors whose scores might not fit into 64 bits. A shorter
    vector counts as if zeros followed. Repeated rows are found repeatedly, repeated queries
    answered repeatedly; with fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        embedding = F.col("embedding").cast("array<double>")
        finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")).filter(F.col("vec_id").isNotNull() & finite)

    index, remove = passing(index_vectors(usable(vectors)), "vector-index")
    files = sorted(index.inputFiles())
    asked = usable(queries)
    tasks = max(spark.sparkContext.defaultParallelism, -(-asked.count() // QUERY_ROWS))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_ROWS):
                part = whole.slice(start, QUERY_ROWS)
                search = Search(*whole_vectors(part.column(0), part.column(1)), k)
                for path in files:
                    with open_file(path) as source:
                        file = pq.ParquetFile(source)
                        for group in range(file.num_row_groups):
                            search.visit(file, group)
                rows = [(query, rank, -there, score) for query, best in zip(search.ids, search.best, strict=True) for rank, (score, there) in enumerate(best, 1)]
                columns = zip(*rows, strict=True) if rows else ([], [], [], [])
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["query_id", "rank", "vec_id", "score"])

    found = stored(asked.repartition(tasks).mapInArrow(answer, "query_id long, rank int, vec_id long, score long"), "top-products")
    remove()
    return found


def neighbours_of_sample(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best partners of each vector whose id is divisible by ``every``."""
    return top_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
