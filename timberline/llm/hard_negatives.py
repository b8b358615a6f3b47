"""Hard negatives for contrastive training, found through angles and exact scores.

Each vector is stored with its length and its angles to a few reference
directions. By the triangle inequality these angles bound the angle between any
two vectors, so also their cosine and, with the lengths, their inner product. A
run of similar vectors is scored against an anchor only if these bounds overlap
the range of scores that the anchor still looks for; scores are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.llm.top_products import usable
from timberline.session import run_dir

REFERENCES = 16
SAMPLE_ROWS = 1024
BLOCK_BYTES = 16 << 20
RUN_VECTORS = 512
ANCHORS = 1024
ANGLE_ERROR = 1e-6
LEAST, MOST = -(2**63), 2**63 - 1


def padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of one width; missing components are zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    full = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return full


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, each as far from the earlier ones as possible."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen, nearest = [], np.full(len(units), -np.inf)
    for _ in range(min(count, len(units))):
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def angles_to(vectors: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1e-300)[:, None], -1, 1))


def store_angles(vectors: DataFrame, width: int, folder: str) -> DataFrame:
    """Write ``row``, ``id``, ``label``, ``v``, ``length`` and ``angles`` below ``folder`` and read them back.

    The reference directions come from the ``SAMPLE_ROWS`` vectors with the
    smallest hashes; they change how much is skipped, never the result.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()
    found = sample.column("v").combine_chunks()
    references = spread_directions(padded(found, width), REFERENCES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = padded(batch.column("v"), width)
            lengths = np.linalg.norm(values, axis=1)
            angles = angles_to(values, lengths, references)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * angles.shape[1]
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), listed], [*batch.schema.names, "length", "angles"])

    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), "id", "label", "v")
    schema = "row long, id long, label string, v array<long>, length double, angles array<double>"
    numbered.mapInArrow(run, schema).write.parquet(folder)
    return vectors.sparkSession.read.schema(schema).parquet(folder)


class Vectors:
    """A batch of stored vectors in arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int):
        if isinstance(batch, pa.Table):
            batch = batch.combine_chunks().to_batches()[0]
        self.row, self.id = batch.column("row").to_numpy(), batch.column("id").to_numpy()
        self.label = batch.column("label").to_numpy(zero_copy_only=False).astype(object)
        self.v, self.length = padded(batch.column("v"), width), batch.column("length").to_numpy()
        self.angles = padded(batch.column("angles"), 0)

    def take(self, at: np.ndarray | slice) -> Vectors:
        part = object.__new__(Vectors)
        part.__dict__ = {name: values[at] for name, values in self.__dict__.items()}
        return part

    def runs(self) -> list[Vectors]:
        """Runs of vectors that lie near the same reference, at similar angles."""
        if not self.angles.shape[1]:
            order = np.arange(len(self.row))
        else:
            order = np.lexsort((self.angles.min(axis=1), self.angles.argmin(axis=1)))
        return [self.take(order[i : i + RUN_VECTORS]) for i in range(0, len(order), RUN_VECTORS)]


def score_bounds(anchors: Vectors, run: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest score that any vector of the run can have with each anchor."""
    near, far = run.angles.min(axis=0) - ANGLE_ERROR, run.angles.max(axis=0) + ANGLE_ERROR
    a = anchors.angles
    least = np.maximum(a - far, near - a).max(axis=1, initial=0)
    most = np.minimum(a + far, 2 * np.pi - a - near).min(axis=1, initial=np.pi)
    short, long = run.length.min(), run.length.max()
    high, low = np.cos(least), np.cos(np.maximum(most, least))
    slack = 1 + ANGLE_ERROR * anchors.length * long
    return (
        anchors.length * np.where(low < 0, long, short) * low - slack,
        anchors.length * np.where(high > 0, long, short) * high + slack,
    )


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Whole-number inner products; floating point serves while it is exact."""
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(
    anchors: Vectors, lows: np.ndarray, highs: np.ndarray, runs: list[Vectors], k: int, same_label: bool
) -> tuple[np.ndarray, ...]:
    """The k best vectors in each anchor's score ranges: anchor, range, row, id, score.

    ``lows`` and ``highs`` have a row per anchor and a column per range.
    """
    floor = lows.copy()  # nothing below the k-th best so far is looked for
    best = tuple(np.zeros(0, np.int64) for _ in range(5))
    for run in runs:
        least, most = score_bounds(anchors, run)
        live = np.flatnonzero(((floor <= most[:, None]) & (highs >= least[:, None]) & (floor <= highs)).any(axis=1))
        if not len(live):
            continue
        part = anchors.take(live)
        scores = products(part.v, run.v, float(part.length.max() * run.length.max()))
        wanted = ((part.label[:, None] == run.label) == same_label) & (part.row[:, None] != run.row)
        new = []
        for j in range(lows.shape[1]):
            fits = wanted & (scores >= floor[live, j, None]) & (scores <= highs[live, j, None])
            if fits.shape[1] > k:
                ranked = np.where(fits, scores, LEAST)
                fits &= scores >= np.partition(ranked, -k, axis=1)[:, -k, None]
            at, found = np.nonzero(fits)
            new.append((live[at], np.full(len(at), j), run.row[found], run.id[found], scores[at, found]))
        best = tuple(np.concatenate(x) for x in zip(best, *new))
        order = np.lexsort((best[2], best[3], ~best[4], best[1], best[0]))
        group = (best[0] * lows.shape[1] + best[1])[order]
        rank = np.arange(len(order)) - np.searchsorted(group, group)
        last = order[rank == k - 1]
        floor[best[0][last], best[1][last]] = best[4][last]
        best = tuple(x[order[rank < k]] for x in best)
    return best


def best_in_ranges(stored: DataFrame, anchors: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows of ``stored`` in each score range of each anchor.

    ``anchors`` are rows of ``stored`` with arrays ``lows`` and ``highs``. The
    table is cut into blocks of ``BLOCK_BYTES``; a task holds one block while
    all anchors pass by. Returns ``anchor`` (a row), ``part`` (position of the
    range), ``row``, ``id``, ``score``, and ``rank`` from 1.
    """
    size = max(1, BLOCK_BYTES // (8 * (width + REFERENCES)))
    blocks = max(1, -(-stored.count() // size))
    none = F.array().cast("array<long>")
    held = stored.select((F.monotonically_increasing_id() % blocks).alias("block"), F.lit(0).alias("side"), "*", none.alias("lows"), none.alias("highs"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    passing = anchors.select(every.alias("block"), F.lit(1).alias("side"), *stored.columns, "lows", "highs")
    dealt = held.unionByName(passing).repartition(blocks, "block").sortWithinPartitions("block", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, runs = None, [], []
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("side").to_numpy()
            for key in np.unique(keys):
                part = batch.slice(int(np.searchsorted(keys, key)), int(np.count_nonzero(keys == key)))
                if block != key // 2:
                    block, rows, runs = key // 2, [], []
                if key % 2 == 0:
                    rows.append(part)
                    continue
                if rows:
                    runs, rows = Vectors(pa.Table.from_batches(rows), width).runs(), []
                for first in range(0, len(part), ANCHORS):
                    some = part.slice(first, ANCHORS)
                    ranges = [np.array(some.column(c).to_pylist(), np.int64) for c in ("lows", "highs")]
                    asked = Vectors(some, width)
                    at, *found = search(asked, *ranges, runs, k, same_label)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (asked.row[at], *found)], ["anchor", "part", "row", "id", "score"]
                    )

    found = dealt.mapInArrow(run, "anchor long, part long, row long, id long, score long")
    best = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors_every: int,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` has ``id``, ``label`` and ``vector``; components become
    ``floor(scale * x)``, and a score is the inner product with the anchor.
    Anchors are the rows whose id is divisible by ``anchors_every``. The
    positives of an anchor are its best rows of the same label. For each, the
    best rows of other labels follow whose score is ``low`` to ``high`` percent
    of the positive's. Ties go to the smaller id.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Shorter vectors end in zeros. Rows that share an id
    stay separate rows. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard-negatives")
    labelled = vectors.where("label IS NOT NULL").withColumn("label", F.col("label").cast("string"))
    rows = usable(labelled, "id", "vector", "label").withColumn(
        "v", F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    )
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    stored = store_angles(rows, width, f"{folder}/vectors")
    anchors = stored.where(F.col("id") % anchors_every == 0)
    whole = anchors.withColumns({"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))})
    best_in_ranges(stored, whole, width, positives, True).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select(
        "anchor", F.col("rank").alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    share = F.col("positive_score").cast("decimal(20,0)")
    ranges = found.groupBy("anchor").agg(
        F.sort_array(
            F.collect_list(F.struct("number", F.ceil(share * low / 100).alias("low"), F.floor(share * high / 100).alias("high")))
        ).alias("ranges")
    )

    def bounds(name: str, empty: int) -> Column:
        """One value per positive, filled up with ranges that hold nothing."""
        values = F.transform("ranges", lambda r: r[name].cast("long"))
        return F.slice(F.concat(values, F.array_repeat(F.lit(empty).cast("long"), positives)), 1, positives)

    asked = anchors.join(ranges, anchors["row"] == ranges["anchor"]).withColumns(
        {"lows": bounds("low", 1), "highs": bounds("high", 0)}
    )
    hard = best_in_ranges(stored, asked, width, negatives, False).withColumn("number", F.col("part") + 1)
    named = hard.join(found, ["anchor", "number"]).join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
