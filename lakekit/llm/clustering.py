"""Clusters of embedding vectors around centroids, in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.simplex import Simplex, nearest
from lakekit.llm.storage import stored
from lakekit.sources.tables import read_table

# Components below this size keep every squared distance of up to 1024 components within a long.
LARGEST = float(1 << 25)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def quantised_vectors(vectors: DataFrame, dims: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as the integer floor(``scale`` * x).

    Left out are null vectors, those without exactly ``dims`` components, and those with a component that is
    null, not finite, or so large that a squared distance would not fit a long.
    """

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), dims), False))
            scaled = np.floor(scale * _matrix(pc.cast(batch["embedding"], pa.list_(pa.float64())), dims))
            fits = (np.abs(scaled) < LARGEST).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(fits)), _lists(scaled[fits].astype(np.int64))],
                                             ["vec_id", "vector"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(quantise, f"vec_id {id_type}, vector array<long>")


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dims: int = 64, scale: int = 64,
                      pivots: int = 8) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` of moving them to their vectors' mean.

    Centroids start as the vectors whose ids have the smallest SHA-256 of ``seed:id``.  Means are rounded down
    by component; a centroid without vectors stays; of equally near centroids the smallest number wins.  Each vector's
    distances to ``pivots`` of the first centroids are computed once and stored as the apex of a simplex; bounds from the
    apexes leave few centroids to compare in full.  The driver holds the centroids only.

    Returns a row per vector that ``quantised_vectors`` keeps: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all; null beyond a long) and ``centroid_sha256`` (of
    the centroid's components, joined by commas).  Repeated rows count each; a null id hashes as an empty one.  With fewer
    than ``k`` vectors each starts a centroid; without any there are no rows.
    """
    spark = vectors.sparkSession
    whole = quantised_vectors(vectors, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.withColumn("order", order).orderBy("order", "vector").limit(k).collect()
    centres = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dims)
    simplex = Simplex(centres, pivots) if len(centres) else None

    def with_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch["vector"], dims))
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apexes)], ["vec_id", "vector", "apex"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    placed = stored(whole.mapInArrow(with_apexes, f"vec_id {id_type}, vector array<long>, apex array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch["vector"], dims)
        return rows, *nearest(rows, _matrix(batch["apex"], len(simplex.pivots)), centres, simplex.apexes(centres))

    for _ in range(rounds if len(centres) else 0):

        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows, cluster, _ = assigned(batch, centres)
                    np.add.at(total, cluster, rows)
                    members += np.bincount(cluster, minlength=len(centres))
            held = np.flatnonzero(members)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(held, dims)), pa.array(np.tile(np.arange(dims), len(held))), pa.array(total[held].ravel()),
                 pa.array(np.repeat(members[held], dims))], ["cluster", "component", "total", "members"])

        moved = (placed.select("vector", "apex").mapInArrow(sums, "cluster long, component long, total long, members long")
                 .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect())
        centres = centres.copy()
        for r in moved:
            centres[r.cluster, r.component] = r.total // r.members

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, centres)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    found = stored(placed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}

    def as_long(x: int) -> int | None:
        return x if x < 1 << 63 else None

    clusters = spark.createDataFrame(
        [(i, as_long(total), as_long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest())
         for i, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def centroid_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every vector of ``embeddings``: 16 centroids, three rounds."""
    return centroid_clusters(read_table(spark, tables_dir, "embeddings"))
