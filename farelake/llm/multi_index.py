"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies its cell.
A query probes cells in order of summed distance until it has enough candidates, which are then
reranked using their original vectors. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from farelake.llm.arrays import lengths_to_offsets
from farelake.llm.frames import deduplicate_by_key, get_shuffle_partitions, store
from farelake.session import empty_dataframe

_MAX_CENTROIDS = 512
_KMEANS_ITERATIONS = 15
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"

Codebooks = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MultiIndex:
    """The two codebooks, the number of entries per cell, and all entries as ``vec_id, embedding, cell``."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop null, empty, all-zero and non-finite vectors and return ``vec_id, embedding``, deduplicated by id."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = df.select(col("vec_id").cast("long"), "embedding").filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation does not affect inner products, since the extra components would be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _count_dimensions(codebooks: Codebooks) -> int:
    return sum(codebook.shape[1] for codebook in codebooks)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _quantise(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = map(
            _find_nearest_centroids,
            _split_subvectors(
                _to_matrix(batch["embedding"], _count_dimensions(codebooks))
            ),
            codebooks,
        )
        yield batch.append_column("cell", pa.array(first * len(codebooks[1]) + second))


def build_index(
    vectors: DataFrame, rows_per_cell: int = 16, sample_rows: int = 20_000
) -> MultiIndex:
    """Index all valid vectors in cells of about ``rows_per_cell`` entries, with at most 512 centroids per codebook.

    Sampling applies only to fitting the codebooks, which uses at most ``sample_rows`` vectors. Shorter vectors
    are zero-padded to the length of the longest.
    """
    vectors = filter_valid_vectors(vectors)
    empty_entries = vectors.withColumn("cell", lit(None).cast("long")).limit(0)
    num_vectors, dimensions = vectors.select(
        count("*"), F.max(size("embedding"))
    ).first()
    if not num_vectors:
        return MultiIndex(
            (np.empty((0, 0)), np.empty((0, 0))), np.empty(0, np.int64), empty_entries
        )
    sample = _to_matrix(_sample_vectors(vectors, sample_rows)["embedding"], dimensions)
    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / rows_per_cell)), _MAX_CENTROIDS, len(sample)
    )
    codebooks = tuple(
        _fit_kmeans(subvectors, num_centroids)
        for subvectors in _split_subvectors(sample)
    )
    entries = store(
        vectors.mapInArrow(
            partial(_quantise, codebooks=codebooks), empty_entries.schema
        ),
        "entries",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def _distances(query: np.ndarray, codebooks: Codebooks) -> list[np.ndarray]:
    """Return each subvector's centroid distances as negated inner products, which are additive across subvectors."""
    return [
        -(codebook @ subvector)
        for codebook, subvector in zip(codebooks, _split_subvectors(query))
    ]


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Lazily yield all cells in ascending order of summed centroid distance (the multi-sequence algorithm).

    The heap holds the frontier of the grid formed by the two sorted lists, with at most one cell per row.
    """
    rows = first_dists.argsort(kind="stable").tolist()
    columns = second_dists.argsort(kind="stable").tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _probe(
    batches: Iterable[pa.RecordBatch],
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    visits: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed block, listing the cells to search in that block."""
    sizes = cell_sizes.tolist()
    offsets = lengths_to_offsets(cell_sizes).tolist()
    for batch in batches:
        for row, query in enumerate(
            _to_matrix(batch["embedding"], _count_dimensions(codebooks))
        ):
            cells_by_block = defaultdict(list)
            num_candidates = 0
            for cell in filter(
                sizes.__getitem__, cells_by_distance(*_distances(query, codebooks))
            ):
                for block in range(
                    offsets[cell] // block_rows,
                    (offsets[cell + 1] - 1) // block_rows + 1,
                ):
                    cells_by_block[block].append(cell)
                num_candidates += sizes[cell]
                if num_candidates >= visits:
                    break
            yield (
                batch.take([row] * len(cells_by_block))
                .append_column("block", pa.array(cells_by_block.keys()))
                .append_column(
                    "cells", pa.array(cells_by_block.values(), pa.list_(pa.int32()))
                )
            )


def _select_top_k(
    query_id: int,
    query: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    max_norm: float,
    k: int,
) -> pa.Table:
    """Return the top ``k`` vectors by inner product, excluding ``query_id``. No vector's norm may exceed ``max_norm``.

    A fast matrix product builds a shortlist, with a tolerance for rounding error. The shortlist is rescored with
    a fixed summation order, so that identical vectors get identical scores regardless of their position.
    """
    if len(ids) > k + 1:
        approx_scores = vectors @ query
        shortlist = approx_scores >= np.partition(approx_scores, -k - 1)[
            -k - 1
        ] - 1e-9 * max_norm * np.linalg.norm(query)
        ids, vectors = ids[shortlist], vectors[shortlist]
    scores = np.cumsum(vectors * query, axis=1)[:, -1]
    order = np.lexsort((ids, -scores))
    order = order[ids[order] != query_id][:k]
    return pa.table(
        {
            "query_id": np.full(len(order), query_id),
            "vec_id": ids[order],
            "score": scores[order],
        }
    )


def _rerank(
    entries: pa.Table | pa.RecordBatch, probes: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``cells`` if that column is present."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dimensions)
    cells = entries["cell"].to_numpy()
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    results = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})]
    for probe, query in zip(
        probes.to_struct_array(), _to_matrix(probes["embedding"], dimensions)
    ):
        visited = (
            np.isin(cells, probe["cells"].values.to_numpy())
            if "cells" in probe
            else slice(None)
        )
        results.append(
            _select_top_k(
                probe["vec_id"].as_py(),
                query,
                ids[visited],
                vectors[visited],
                max_norm,
                k,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _rank_results(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def estimate_visits_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float, sample_size: int = 256
) -> int:
    """Estimate how many entries each query must scan for the mean recall@k to reach ``recall``.

    The estimate is empirical: ground truth comes from a brute-force search for at most ``sample_size`` queries.
    """
    sample = _sample_vectors(filter_valid_vectors(queries), sample_size)
    dimensions = _count_dimensions(index.codebooks)
    if not sample.num_rows or not index.cell_sizes.any():
        return 0

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(batch, sample, dimensions, k).to_batches()

    ground_truth = _rank_results(
        index.entries.mapInArrow(search_brute_force, _SEARCH_RESULT_SCHEMA), k
    )
    # Safe to broadcast and collect: at most ``sample_size * k`` rows.
    true_cells = (
        index.entries.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("cell"))
    )
    queries_by_id = dict(
        zip(sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"], dimensions))
    )
    required_visits = [0]
    for query_id, cells in true_cells.collect():
        distances = np.add.outer(
            *_distances(queries_by_id[query_id], index.codebooks)
        ).ravel()
        required_visits += [
            index.cell_sizes[distances <= distances[cell]].sum() for cell in cells
        ]
    return int(np.quantile(required_visits, recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    block_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id, rank, vec_id, score``. Ties go to the smaller id.

    Queries pass through ``filter_valid_vectors``, and self-matches are excluded by id. Each query probes whole
    cells until it has at least ``visits`` candidates, and more than ``k``. A task processes about ``block_rows``
    entries and at most about ``block_queries`` queries at a time; a skewed cell spans several blocks.
    """
    spark = queries.sparkSession
    num_entries = int(index.cell_sizes.sum())
    queries = filter_valid_vectors(queries)
    num_query_batches = math.ceil(queries.count() / block_queries)
    if not num_entries or not num_query_batches:
        return _rank_results(empty_dataframe(spark, _SEARCH_RESULT_SCHEMA), k)
    codebooks = index.codebooks
    sizes = index.cell_sizes
    block_rows = math.ceil(num_entries / math.ceil(num_entries / block_rows))
    # Safe to broadcast: one row per cell, so its size is bounded by the centroid count, not the data volume.
    layout = pa.table(
        {
            "cell": np.arange(len(sizes)),
            "start": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    entries = index.entries.join(
        broadcast(spark.createDataFrame(layout)), "cell"
    ).select(
        *index.entries.columns,
        expr(f"(start + pmod(xxhash64(vec_id), size)) div {block_rows}").alias("block"),
        explode(
            sequence(lit(0).cast("long"), lit(num_query_batches - 1).cast("long"))
        ).alias("turn"),
    )
    probe = partial(
        _probe,
        codebooks=codebooks,
        cell_sizes=sizes,
        visits=max(visits, k + 1),
        block_rows=block_rows,
    )
    probes = (
        queries.repartition(get_shuffle_partitions(spark), "vec_id")
        .mapInArrow(probe, f"{queries.schema.toDDL()}, block long, cells array<int>")
        .withColumn("turn", pmod(xxhash64("vec_id"), lit(num_query_batches)))
    )
    dimensions = _count_dimensions(codebooks)
    cogrouped = entries.groupBy("block", "turn").cogroup(
        probes.groupBy("block", "turn")
    )
    return _rank_results(
        cogrouped.applyInArrow(
            lambda entry_group, probe_group: _rerank(
                entry_group, probe_group, dimensions, k
            ),
            _SEARCH_RESULT_SCHEMA,
        ),
        k,
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Index ``vectors`` and run ``search`` with enough candidates per query to reach the target ``recall``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Inputs are filtered and
    deduplicated by ``filter_valid_vectors``. A query with fewer than ``k`` candidates returns all of them, and
    empty input returns no rows.
    """
    index = build_index(vectors)
    return search(
        index, queries, k, estimate_visits_for_recall(index, queries, k, recall)
    )
