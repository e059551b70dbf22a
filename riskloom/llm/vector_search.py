"""Exact top-k inner product search over a vector-approximation file (VA-file).

Each component is quantized to a grid cell. Cells give lower and upper bounds on a vector's score, so scanning them
prunes most vectors. The rest are scored exactly, highest upper bound first, until no bound can reach the k-th
result (Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces", 1998). The distance is the negated score, so its lower bound is the score's upper bound.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.llm.packing import pack, unpack
from riskloom.operators.ranking import top_per_group
from riskloom.storage.workspace import materialize_as_parquet

# Number of query-vector pairs whose bounds are held in memory at once.
_BOUNDS_BATCH_SIZE = 1 << 20
# Maximum number of index blocks scanned per task, which limits the cost of a task retry.
_BLOCKS_PER_SHARD = 256


@dataclass(frozen=True)
class VectorIndex:
    """A VA-file index: a materialized table with one row for each of `block_count` vector blocks."""

    blocks: DataFrame
    block_count: int
    component_type: str


class Matches(NamedTuple):
    """The running top-k matches for a query, in descending score order."""

    ids: np.ndarray
    scores: np.ndarray


def _clean_vectors(vectors: DataFrame, component_type: str) -> DataFrame:
    """Drop rows with null or non-finite values and deduplicate by id."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{component_type}>")
    ).dropna()
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return rows.filter(is_finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width` and cast them to a 64-bit type."""
    padded = np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])
    return padded.astype(np.promote_types(matrix.dtype, np.int64))


def _quantize(vectors: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Return each component's cell index, and the minimum and maximum value per cell and dimension."""
    values = vectors.astype(np.float64)
    dim_min = values.min(axis=0)
    dim_range = np.ptp(values, axis=0)
    cells = np.minimum(
        (values - dim_min) / np.where(dim_range > 0, dim_range, 1) * 2**bits,
        2**bits - 1,
    ).astype(np.uint8)
    cell_min, cell_max = (
        np.full((2**bits, values.shape[1]), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    np.minimum.at(cell_min, (cells, np.arange(values.shape[1])), values)
    np.maximum.at(cell_max, (cells, np.arange(values.shape[1])), values)
    return {"cells": cells, "floors": cell_min, "ceilings": cell_max}


def _build_blocks(
    vectors: DataFrame, component_type: str, block_rows: int, bits: int | None
) -> tuple[DataFrame, int]:
    """Hash-partition vectors by id into materialized blocks of about `block_rows`, adding cells if `bits` is set."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        values = pc.list_flatten(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), max(lengths.max(), 1)), values.dtype)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        if matrix.dtype.kind == "i":
            matrix = matrix.astype(
                np.min_scalar_type(min(matrix.min(), -1 - matrix.max()))
            )
        arrays = pack(
            ids=rows["vec_id"].to_numpy(),
            vectors=matrix,
            **(_quantize(matrix, bits) if bits else {}),
        )
        return pa.table({"block": rows["block"][:1], "arrays": [arrays]})

    block_count = max(math.ceil(vectors.count() / block_rows), 1)
    bucketed = _clean_vectors(vectors, component_type).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(block_count))
    )
    return (
        materialize_as_parquet(
            bucketed.groupBy("block").applyInArrow(
                pack_block, "block bigint, arrays binary"
            ),
            "vector-blocks",
        ),
        block_count,
    )


def build_index(
    vectors: DataFrame, bits: int = 5, block_rows: int = 8192
) -> VectorIndex:
    """Build an index from `vec_id` and `vector`, with `2 ** bits` cells per dimension in each block.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. For duplicate ids, the
    lexicographically smallest vector is kept. Shorter vectors are zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"bits must lie between 1 and 8, not {bits}")
    component_type = (
        "bigint"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    return VectorIndex(
        *_build_blocks(vectors, component_type, block_rows, bits), component_type
    )


def _compute_exact_scores(
    vectors: np.ndarray, query: np.ndarray, max_abs_score: float
) -> np.ndarray:
    """Compute inner products, given a bound on their magnitude. Integer scores are clamped to the 64-bit range."""
    if vectors.dtype.kind == "f" or max_abs_score < 2.0**62:
        return (vectors * query).sum(axis=1)
    return np.clip(
        vectors.astype(object) @ query.astype(object), 1 - 2**63, 2**63 - 1
    ).astype(np.int64)


def refine_top_k(
    top_k: Matches,
    block: dict,
    query: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> Matches:
    """Merge a block into the running top `k`, pruning by its score bounds. A bound of -inf excludes a row."""
    threshold = (
        np.partition(np.append(lower, top_k.scores), -k)[-k]
        if k <= len(lower) + len(top_k.ids)
        else -np.inf
    )
    candidates = np.flatnonzero(upper >= max(threshold, np.finfo(float).min))
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    max_abs_score = max(
        upper[candidates].max(initial=0), -lower[candidates].min(initial=0)
    )
    batch_size = k
    while candidates.size and (
        len(top_k.ids) < k or upper[candidates[0]] >= top_k.scores[-1]
    ):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        ids = np.append(top_k.ids, block["ids"][batch])
        scores = np.append(
            top_k.scores,
            _compute_exact_scores(block["vectors"][batch], query, max_abs_score),
        )
        top_indices = np.lexsort((ids, -scores))[:k]
        top_k = Matches(ids[top_indices], scores[top_indices])
    return top_k


def _iter_score_bounds(
    block: dict, queries: dict, skip_own_id: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query with lower and upper score bounds for every vector in a block, using only the cells."""
    cell_min, cell_max = (
        np.take_along_axis(block[key], block["cells"], axis=0)
        for key in ("floors", "ceilings")
    )
    centres = (cell_min + cell_max) / 2
    # The relative epsilon covers floating-point error in the bounds themselves.
    radii = (cell_max - cell_min) / 2 + 1e-9 * np.maximum(
        np.abs(cell_min), np.abs(cell_max)
    )
    batch_size = max(_BOUNDS_BATCH_SIZE // len(centres), 1)
    for batch_slice in (
        slice(start, start + batch_size)
        for start in range(0, len(queries["ids"]), batch_size)
    ):
        query_batch = _pad_or_truncate(
            queries["vectors"][batch_slice], centres.shape[1]
        )
        approx_scores = query_batch.astype(float) @ centres.T
        margins = np.abs(query_batch.astype(float)) @ radii.T
        if skip_own_id:
            approx_scores[queries["ids"][batch_slice, None] == block["ids"]] = -np.inf
        yield from zip(query_batch, approx_scores - margins, approx_scores + margins)


def _search_shard(
    block_pairs: Iterable[pa.StructScalar], k: int, skip_own_id: bool, score_type: type
) -> pa.RecordBatch:
    """Search an index shard for one block of queries, using the running top-k to prune later index blocks."""
    matches = repeat(Matches(np.empty(0, np.int64), np.empty(0, score_type)))
    for pair in block_pairs:
        block, queries = unpack(pair["arrays"]), unpack(pair["queries"])
        with_bounds = zip(matches, _iter_score_bounds(block, queries, skip_own_id))
        matches = [
            refine_top_k(top_k, block, query, lower, upper, k)
            for top_k, (query, lower, upper) in with_bounds
        ]
    ids, scores = zip(*matches)
    columns = [
        np.repeat(queries["ids"], list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to `k` matches per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Queries follow the input schema and cleaning rules of `build_index`. Ties go to the smaller id. The index is split
    into shards. Each task searches one shard, block by block, for about `block_rows` queries and emits at most `k`
    rows per query, regardless of ties.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_pairs = (pair for batch in batches for pair in batch.to_struct_array())
        for _, task_pairs in groupby(
            block_pairs, key=lambda pair: pair["task"].as_py()
        ):
            yield _search_shard(task_pairs, k, skip_own_id, score_type)

    score_type = np.int64 if index.component_type == "bigint" else np.float64
    query_blocks, query_block_count = _build_blocks(
        queries, index.component_type, block_rows, bits=None
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    block = F.col("block")
    shard_count = min(
        math.ceil(
            max(parallelism / query_block_count, index.block_count / _BLOCKS_PER_SHARD)
        ),
        index.block_count,
    )
    task_count = shard_count * query_block_count
    shard_task_ids = F.sequence(
        block % shard_count, F.lit(task_count - 1), F.lit(shard_count)
    )
    query_task_ids = F.sequence(block * shard_count, (block + 1) * shard_count - 1)
    index_blocks = index.blocks.select(
        F.explode(shard_task_ids).alias("task"), "arrays"
    ).repartition(task_count, "task")
    query_blocks = query_blocks.select(
        F.explode(query_task_ids).alias("task"), F.col("arrays").alias("queries")
    )
    block_pairs = index_blocks.join(
        query_blocks.repartition(task_count, "task").hint("merge"), "task"
    )
    shard_matches = block_pairs.mapInArrow(
        search_partition,
        f"query_id bigint, vec_id bigint, score {index.component_type}",
    )
    top_k = top_per_group(shard_matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
