"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and lists are stored in shards of bounded
size. Queries are shuffled to the lists they probe in slices of bounded size, so neither side is broadcast and a
skewed list is spread over many tasks. The nearest lists are probed first: their results set a score threshold
that lets the scan prune most candidates in the remaining lists.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from io import BytesIO
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm.dimension_scan import DimensionScan, normalise_vectors
from linkwright.llm.ragged import Ragged
from linkwright.operators.frames import aggregate
from linkwright.storage.location import Location
from linkwright.storage.staging import Staging, new_staging_path, make_staging_writer

MAX_LISTS = 4096

_MODEL_FILE = "model.npz"
_SHARDS_SCHEMA = "list int, shard bigint, ids array<bigint>, originals array<double>, rotated array<float>"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Oversample so that a small sample does not come out empty by chance.
_EXTRA_SAMPLES = 50
_SAMPLES_PER_LIST = 8
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexSettings:
    """IVF index settings. At most `max_samples` vectors are collected to the driver to fit the centroids.

    A task holds one shard of about `shard_rows` vectors and one slice of about `slice_rows` queries.
    `block_width` and `significance` are passed to `DimensionScan`.
    """

    max_samples: int = 32_768
    shard_rows: int = 2048
    slice_rows: int = 512
    block_width: int = 16
    significance: float = 0.01
    seed: int = 0


def build_index(
    vectors: DataFrame,
    folder: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> "VectorIndex":
    """Index all rows (`vec_id`, `embedding`) in a new folder, by default below `spark.checkpoint.dir`.

    Rows take no part, in the index or as queries, if their id is null or their vector is null, empty, zero,
    not of the commonest length, or holds a null or non-finite value. Of rows that share an id, the greatest
    vector counts. Without indexed rows or queries nothing is found. Other columns are ignored.
    """
    spark = vectors.sparkSession
    index_path = Location(spark, folder or new_staging_path(spark, "vector-index"))
    dimensions = _filter_valid_vectors(vectors).selectExpr(
        "vec_id", "size(vector) AS dimension"
    )
    dimension_counts = aggregate(dimensions, ["dimension"], n="count(DISTINCT vec_id)")
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("n"), "dimension"
    ).first() or (1, 0)
    rows = _prepare_vectors(vectors, dimension)

    sampled_rows = rows.withColumn(
        "draw", F.expr(f"pmod(xxhash64({settings.seed}, vec_id), {2**53}) / {2**53}")
    )
    sampled_rows = sampled_rows.filter(
        F.col("draw") * num_vectors < settings.max_samples + _EXTRA_SAMPLES
    )
    sample = _to_matrix(
        sampled_rows.orderBy("draw").limit(settings.max_samples).toArrow()["vector"],
        dimension,
    )
    centroids = _fit_centroids(
        sample,
        min(
            ceil(sqrt(num_vectors) / 4),
            ceil(len(sample) / _SAMPLES_PER_LIST),
            MAX_LISTS,
        ),
    )
    scan = DimensionScan.of(
        dimension, settings.block_width, settings.significance, settings.seed
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        matrix = _to_matrix(shard["vector"], dimension)
        arrays = {
            "ids": shard["vec_id"].to_numpy(),
            "originals": matrix.ravel(),
            "rotated": scan.rotate(matrix),
        }
        packed = {
            name: Ragged.of_lengths(values, [len(values)]).as_lists()
            for name, values in arrays.items()
        }
        return pa.table(
            {"list": shard["list"][:1], "shard": shard["shard"][:1], **packed}
        )

    with Staging(spark) as scratch:
        assignments = scratch.keep(
            rows.withColumn("list", _nearest_lists(centroids, 1)[0])
        )
        shard_counts = _count_partitions_per_list(
            assignments, len(centroids), settings.shard_rows
        )
        sharded = assignments.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), _lookup_by_list(shard_counts))
        )
        make_staging_writer(
            sharded.groupBy("list", "shard").applyInArrow(pack_shard, _SHARDS_SCHEMA)
        ).parquet(f"{index_path.uri}/shards")

    model = {"centroids": centroids, "shards": shard_counts, **asdict(scan)}
    np.savez(buffer := BytesIO(), slice_rows=settings.slice_rows, **model)
    index_path.write_bytes(_MODEL_FILE, buffer.getvalue())
    return VectorIndex(spark, index_path.uri)


class VectorIndex:
    """An IVF index loaded from a folder written by `build_index`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        index_path = Location(spark, folder)
        self._model = dict(np.load(BytesIO(index_path.read_bytes(_MODEL_FILE))))
        self._scan = DimensionScan(
            *(self._model[name] for name in ("rotation", "ends", "shares"))
        )
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
            f"{index_path.uri}/shards"
        )
        self.lists, self.dimension = self._model["centroids"].shape

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return the approximate top `k` per query: `query_id`, one-based `rank`, `vec_id` and the exact `score`.

        Rows with the query's own id are excluded, and ties go to the smaller id. Each query searches its `probes`
        nearest lists (estimated by `probes_for` by default), or all lists if the first pass finds fewer than `k` rows.
        """
        probes = min(probes or self.probes_for(queries, k), self.lists)
        initial_lists = f"slice(lists, 1, {isqrt(probes)})"
        routes = (
            _prepare_vectors(queries, self.dimension)
            .toDF("query_id", "vector")
            .filter(F.lit(probes > 0))
        )
        with Staging(queries.sparkSession) as scratch:
            routes = scratch.keep(
                routes.withColumn(
                    "lists", _nearest_lists(self._model["centroids"], probes)
                )
            )
            initial_routes = routes.withColumns(
                {"lists": F.expr(initial_lists), "floor": F.lit(-np.inf)}
            )
            initial_hits = scratch.keep(
                _select_top_k(self._probe(initial_routes, k), k)
            )

            thresholds = initial_hits.filter(f"rank = {k}").selectExpr(
                "query_id", "score AS floor"
            )
            remaining_routes = routes.join(thresholds, "query_id", "left").withColumns(
                {
                    "lists": F.expr(
                        f"array_except(if(floor IS NULL, sequence(0, {self.lists - 1}), lists), {initial_lists})"
                    ),
                    "floor": F.coalesce("floor", F.lit(-np.inf)),
                }
            )
            all_hits = initial_hits.drop("rank").unionByName(
                self._probe(remaining_routes, k)
            )
            return Staging(queries.sparkSession).keep(_select_top_k(all_hits, k))

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> int:
        """Estimate how many lists to probe to reach the target `recall` at `k`.

        Runs a brute-force search for up to `max_queries` queries and collects `k` rows per query to the driver.
        This scans the full index, so compute it once and reuse it across small searches.
        """
        query_sample = self._draw(queries, max_queries, seed=0)
        ground_truth = self._true_neighbours(query_sample, k).toArrow()
        if not ground_truth.num_rows:
            return self.lists
        list_ranks = np.argsort(
            _find_nearest_centroids(
                _to_matrix(query_sample["vector"], self.dimension),
                self._model["centroids"],
                self.lists,
            )
        )
        query_indices = pc.index_in(
            ground_truth["query_id"], value_set=query_sample["vec_id"].combine_chunks()
        ).to_numpy()
        return 1 + int(
            np.quantile(
                list_ranks[query_indices, ground_truth["list"].to_numpy()],
                recall,
                method="higher",
            )
        )

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int, max_queries: int = 200
    ) -> float:
        """Return the recall at `k` of `results` against a brute-force search for up to `max_queries` queries.

        The queries are sampled independently of those in `probes_for`.
        """
        ground_truth = self._true_neighbours(
            self._draw(queries, max_queries, seed=1), k
        )
        join_keys = ["query_id", "vec_id"]
        joined = ground_truth.join(
            results.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

    def _draw(self, queries: DataFrame, sample_size: int, seed: int) -> pa.Table:
        return (
            _prepare_vectors(queries, self.dimension)
            .orderBy(F.xxhash64(F.lit(seed), "vec_id"))
            .limit(sample_size)
            .toArrow()
        )

    def _true_neighbours(self, query_sample: pa.Table, k: int) -> DataFrame:
        """Return the exact top `k` neighbours for each query in a small sample, with each neighbour's `list`."""
        dimension = self.dimension

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["ids"].flatten().to_numpy()
                vectors = _to_matrix(batch["originals"], dimension)
                list_ids = batch["list"].take(pc.list_parent_indices(batch["ids"]))
                for query_id, query in zip(
                    query_sample["vec_id"].to_numpy(),
                    _to_matrix(query_sample["vector"], dimension),
                ):
                    scores = np.einsum("ij,j->i", vectors, query)
                    candidates = np.flatnonzero(scores >= np.sort(scores)[-k - 1 :][0])
                    top = candidates[
                        np.lexsort((ids[candidates], -scores[candidates]))[: k + 1]
                    ]
                    hits = _build_hits_table(
                        np.full(len(top), query_id), ids[top], scores[top]
                    )
                    yield from hits.append_column(
                        "list", list_ids.take(top)
                    ).to_batches()

        scored = self._shards.select("list", "ids", "originals").mapInArrow(
            score_batches, f"{_HITS_SCHEMA}, list int"
        )
        return _select_top_k(scored.filter("query_id != vec_id"), k)

    def _probe(self, routes: DataFrame, k: int) -> DataFrame:
        """Search every shard of each query's `lists` for hits that score at least its `floor`."""
        scan, dimension = self._scan, self.dimension

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            if not queries.num_rows or not shard.num_rows:
                return _build_hits_table(
                    np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
                )
            ids, originals, rotated = (
                shard[name][0].values.to_numpy()
                for name in ("ids", "originals", "rotated")
            )
            shard_vectors = scan.vectors(ids, originals.reshape(-1, dimension), rotated)
            query_matrix = _to_matrix(queries["vector"], dimension)
            query_vectors = scan.vectors(
                queries["query_id"].to_numpy(), query_matrix, scan.rotate(query_matrix)
            )
            query_indices, ids, scores = scan.search(
                query_vectors, queries["floor"].to_numpy(), shard_vectors, k
            )
            return _build_hits_table(query_vectors.ids[query_indices], ids, scores)

        def explode_partition_ids(num_partitions: Column) -> Column:
            return F.explode(
                F.when(num_partitions > 0, F.sequence(F.lit(0), num_partitions - 1))
            )

        query_lists = routes.selectExpr(
            "query_id", "vector", "floor", "explode(lists) AS list"
        )
        num_slices = _lookup_by_list(
            _count_partitions_per_list(
                query_lists, self.lists, self._model["slice_rows"]
            )
        )
        sliced_queries = query_lists.withColumn(
            "slice", F.pmod(F.xxhash64("query_id"), num_slices)
        )
        replicated_queries = sliced_queries.withColumn(
            "shard", explode_partition_ids(_lookup_by_list(self._model["shards"]))
        )
        replicated_shards = self._shards.withColumn(
            "slice", explode_partition_ids(num_slices)
        )
        group_keys = ["list", "shard", "slice"]
        return (
            replicated_queries.groupBy(*group_keys)
            .cogroup(replicated_shards.groupBy(*group_keys))
            .applyInArrow(search_shard, _HITS_SCHEMA)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return rows.filter(
        f"vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND {is_finite}"
    )


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return aggregate(
        _filter_valid_vectors(vectors).filter(f"size(vector) = {dimension}"),
        ["vec_id"],
        vector="max(vector)",
    )


def _nearest_lists(centroids: np.ndarray, count: int) -> Column:
    def assign_lists(vectors: pa.Array) -> pa.Array:
        nearest = _find_nearest_centroids(
            _to_matrix(vectors, centroids.shape[1]), centroids, count
        )
        return Ragged.of_lengths(
            nearest.ravel(), np.full(len(nearest), count)
        ).as_lists()

    return F.arrow_udf(assign_lists, "array<int>")("vector")


def _count_partitions_per_list(
    rows: DataFrame, num_lists: int, rows_per_partition: int
) -> np.ndarray:
    list_sizes = dict(rows.groupBy("list").count().collect())
    return np.array(
        [
            ceil(list_sizes.get(list_id, 0) / rows_per_partition)
            for list_id in range(num_lists)
        ],
        np.int64,
    )


def _lookup_by_list(values: np.ndarray) -> Column:
    return F.expr(f"from_json('{values.tolist()}', 'array<bigint>')[list]")


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scored.selectExpr("query_id", rank, "* EXCEPT (query_id)").filter(
        f"rank <= {k}"
    )


def _build_hits_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest centroids, nearest first."""
    nearest = np.empty((len(vectors), count), np.int32)
    for start in range(0, len(vectors), 1024):
        scores = vectors[start : start + 1024] @ centroids.T
        order = (
            scores.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-scores, axis=1, kind="stable")
        )
        nearest[start : start + 1024] = order[:, :count]
    return nearest


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means, initialized from the first rows of `sample`, which must be in random order."""
    unit_vectors = normalise_vectors(sample)[0]
    centroids = unit_vectors[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0]
        sums = np.column_stack(
            [
                np.bincount(assignments, column, num_centroids)
                for column in unit_vectors.T
            ]
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalise_vectors(sums[is_nonzero])[0]
    return centroids
