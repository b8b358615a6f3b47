"""Exact search for the highest inner products, in norm buckets.

Candidates are sorted by length over the whole table and cut into blocks. Every
query first meets the block of the longest vectors; the k-th best product found
there says how long a vector must be to matter at all. Queries are then sorted
by how many blocks they still need, and only those pairs of blocks are sent and
searched, each as an independent piece of work.

Within a pair, candidates are grouped into buckets of falling length. With the
k-th best score found so far, a query needs a certain cosine with a bucket's
longest vector; that local threshold decides how the bucket is pruned for this
query:

* above 1, no candidate can reach it and the bucket is skipped;
* when high, a candidate's share in the query's largest coordinate must lie in
  a narrow range (coordinate pruning);
* otherwise only candidates that are long enough stay (length pruning).

What is left is verified with full products. Blocks return their best k a
query, ties included, and the final ranking merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.session import run_dir

BLOCK_VALUES = 1 << 20  # components in a block of candidates, 8 MB
QUERY_VALUES = 1 << 17
BUCKET = 1024
COORDINATE_FROM = 0.7
SLACK = 1e-9


def usable(vectors: DataFrame, vec_id: str, vector: str, *others: str) -> DataFrame:
    """``id``, ``v`` and ``others`` of the rows with an id and only finite, non-null components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), *others
    )


def write_blocks(rows: DataFrame, order: Column, number: int, path: str) -> tuple[DataFrame, dict[int, float]]:
    """Sort ``rows`` (``id``, ``v``, ``floor``) by ``order`` and store them as about ``number`` blocks of even size.

    Returns the blocks (``block``, ``rows``, ``most``), and ``most``, the highest ``order``, by block.
    """
    dealt = rows.withColumn("order", order).repartitionByRange(number, F.desc("order"), "id")
    dealt = dealt.withColumn("block", F.spark_partition_id())
    packed = dealt.groupBy("block").agg(F.collect_list(F.struct("id", "v", "floor")).alias("rows"), F.max("order").alias("most"))
    packed.write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return stored, {row.block: row.most for row in stored.select("block", "most").collect()}


def needed_blocks(length: dict[int, float], query_length: Column, floor: Column) -> Column:
    """How many blocks, longest first, may hold a product of at least ``floor``."""
    longest = F.array(*map(F.lit, sorted(length.values(), reverse=True)))
    return F.size(F.filter(longest, lambda x: x * query_length * (1 + SLACK) + SLACK >= floor))


def matrix(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and floors of one block; shorter vectors are padded with zeros."""
    ids, vectors, floors = rows.values.flatten()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy().astype(np.float64)
    full = np.zeros((len(lengths), lengths.max(initial=0)))
    full[np.arange(full.shape[1]) < lengths[:, None]] = values
    return ids.to_numpy(), full, floors.to_numpy()


def search(
    query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: query row, candidate id, product.

    Products below a query's ``floor``, its k-th best elsewhere, are left out.
    """
    width = max(queries.shape[1], candidates.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    candidates = np.pad(candidates, ((0, 0), (0, width - candidates.shape[1])))
    lengths = np.linalg.norm(candidates, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, candidates, lengths = ids[order], candidates[order], lengths[order]
    query_lengths = np.maximum(np.linalg.norm(queries, axis=1), SLACK)
    main = np.abs(queries).argmax(axis=1) if width else np.zeros(len(queries), int)
    share = queries[np.arange(len(queries)), main] / query_lengths if width else np.zeros(len(queries))
    floor = floor.copy()  # the k-th best product so far
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for first in range(0, len(ids), BUCKET):
        part, part_ids, part_lengths = (x[first : first + BUCKET] for x in (candidates, ids, lengths))
        longest = max(part_lengths[0], SLACK)
        needed = floor / (query_lengths * longest) - SLACK
        live = np.flatnonzero(needed <= 1)
        if not len(live):
            continue
        keep = part_lengths[None, :] * query_lengths[live, None] >= floor[live, None] - SLACK * longest
        high = needed[live] >= COORDINATE_FROM
        if high.any():
            rows = live[high]
            seen = (part / np.maximum(part_lengths, SLACK)[:, None])[:, main[rows]].T
            least = coordinate_floor(np.clip(needed[rows], 0, 1), share[rows])
            keep[high] &= seen * np.sign(share[rows])[:, None] >= least[:, None] - SLACK
        used = keep.any(axis=0)
        products = queries[live] @ part[used].T
        keep = keep[:, used] & (part_ids[used][None, :] != query_ids[live, None])
        products = np.where(keep, products, -np.inf)
        if products.shape[1] > k:
            kth = np.partition(products, products.shape[1] - k, axis=1)[:, products.shape[1] - k]
            floor[live] = np.maximum(floor[live], kth)
        row, column = np.nonzero((products >= floor[live, None]) & (products > -np.inf))
        best = tuple(np.concatenate(x) for x in zip(best, (live[row], part_ids[used][column], products[row, column])))
        ranked = top_ranks(*best, k, floor)
        best = tuple(x[ranked] for x in best)
    return best


def coordinate_floor(cosine: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Least share of a unit vector in a coordinate where a unit query has ``share``.

    Holds for every vector whose cosine with the query is at least ``cosine``.
    """
    share = np.minimum(np.abs(share), 1)
    return cosine * share - np.sqrt((1 - cosine**2) * (1 - share**2))


def top_ranks(rows: np.ndarray, ids: np.ndarray, products: np.ndarray, k: int, floor: np.ndarray) -> np.ndarray:
    """Positions of each query's k best by product, then id; raises ``floor`` to the k-th."""
    order = np.lexsort((ids, -products, rows))
    sorted_rows = rows[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows)
    last = order[rank == k - 1]
    floor[rows[last]] = np.maximum(floor[rows[last]], products[last])
    return order[rank < k]


def top_products(queries: DataFrame, candidates: DataFrame, k: int, folder: str | None = None) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables hold ``id`` (long) and ``v`` (array of numbers). A query never
    finds its own id; equal products rank by smaller id; fewer candidates than
    ``k`` are all returned. Products are exact while they stay below 2**53 for
    whole-number components. Returns ``query_id``, ``rank`` from 1, ``id``, ``score``.
    ``folder`` must be new and reachable from every executor.
    """
    folder = folder or run_dir(candidates.sparkSession, "top-products")
    found_schema = "query_id long, id long, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_rows, right_rows in zip(batch.column("queries"), batch.column("candidates")):
                query_ids, vectors, floor = matrix(left_rows)
                row, found, product = search(query_ids, vectors, floor, *matrix(right_rows)[:2], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(found), pa.array(product)], ["query_id", "id", "score"]
                )

    def size(rows: DataFrame) -> int:
        count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
        return count * max(width, 1)

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double")))
    unknown = F.lit(float("-inf")).alias("floor")
    query_values = size(queries)
    right, longest = write_blocks(
        candidates.select("id", "v", unknown), length, -(-size(candidates) // BLOCK_VALUES) or 1, f"{folder}/candidates"
    )
    first = min(longest, default=0)
    left, _ = write_blocks(
        queries.select("id", "v", unknown), F.lit(first), -(-query_values // QUERY_VALUES) or 1, f"{folder}/queries"
    )
    # One block has a bounded size, so it can go to every executor.
    head = right.where(F.col("block") == first).select("block", F.col("rows").alias("candidates"))
    met = left.select(F.col("most").alias("block"), F.col("rows").alias("queries")).join(F.broadcast(head), "block")
    met = met.select("queries", "candidates")
    met.mapInArrow(run, found_schema).write.parquet(f"{folder}/first")
    found = candidates.sparkSession.read.parquet(f"{folder}/first")

    if len(longest) > 1:
        floors = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        floor = F.when(F.col("n") >= k, F.col("kth")).otherwise(float("-inf"))
        open_queries = queries.select("id", "v").join(floors, "id", "left").select("id", "v", floor.alias("floor"))
        need = needed_blocks(longest, length, F.col("floor"))
        left, needs = write_blocks(
            open_queries.where(need > 1), need, -(-query_values // QUERY_VALUES) or 1, f"{folder}/open"
        )
        if needs:
            found = found.union(block_pairs(left, needs, right, sorted(longest)).mapInArrow(run, found_schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def block_pairs(queries: DataFrame, needs: dict[int, int], candidates: DataFrame, blocks: list[int]) -> DataFrame:
    """Each block of queries with the blocks it needs, without the first of ``blocks``.

    A pair of blocks is a key of its own, so none is hot. Blocks are small on
    disk but repeated for each pair, so neither side may be broadcast.
    """
    places = F.array(*map(F.lit, blocks))
    open_blocks = F.array(*(F.struct(F.lit(q).alias("q"), F.lit(need).alias("need")) for q, need in needs.items()))
    needing = F.filter(open_blocks, lambda x: x["need"] >= F.array_position(places, F.col("block")))
    left = queries.select(
        F.col("block").alias("q"), F.explode(F.slice(places, F.lit(2), F.col("most") - 1)).alias("c"), F.col("rows").alias("queries")
    )
    right = candidates.where(F.col("block") != blocks[0]).select(
        F.explode(needing["q"]).alias("q"), F.col("block").alias("c"), F.col("rows").alias("candidates")
    )
    return left.hint("merge").join(right, ["q", "c"]).select("queries", "candidates")


def nearest_vectors(spark: SparkSession, root: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best matches of every 20th vector among all others, on a whole-number grid."""
    table = usable(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    vectors = table.withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * scale)))
    found = top_products(vectors.where(F.col("id") % every == 0), vectors, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
