"""Exact top-k recommendation from factor vectors.

For each (model, user) row, score every item vector of the same model by dot product
and keep the ``k`` best, ordered by score descending and then by item id ascending.
Optionally a per-user list of items is left out (items the user already knows).

Scores never become rows: each task multiplies a block of user vectors by the item
matrix in memory (BLAS), keeps the candidates that can reach the top k, re-scores those
exactly (double products summed left to right, the same value a SQL ``aggregate`` over
``zip_with`` gives) and emits one list per user. Per task memory is bounded by
``block_elems`` scores.

Two plans share that kernel:

* **broadcast** (item vectors within the session's broadcast budget, checked per model
  by an aggregate first): item matrices are shipped once to every executor and user
  rows are scored where they lie, with no shuffle at all. Models are packed into groups
  that fit the budget together, one broadcast per group.
* **blocked** (larger catalogues): item vectors are stored on shared storage in order of their
  ids. Each task reads one file of them after another and keeps the best ``k`` of its users so
  far, so neither vectors nor partial lists are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.session import broadcast_limit, scratch_path, ship_package

#: Scores held in memory at once per task (doubles): 4M is 32 MB.
DEFAULT_BLOCK_ELEMS = 4_000_000
#: Users whose lists a task holds at once, and items per file of the blocked plan.
DEFAULT_USER_SIDE, DEFAULT_ITEM_SIDE = 2_000, 100_000
_EPS = np.finfo(np.float64).eps


def exact_scores(U: np.ndarray, Tm: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Dot products of U[rows] and Tm[cols], summed left to right in double precision."""
    out = np.zeros(len(rows), dtype=np.float64)
    for j in range(U.shape[1]):
        out += U[rows, j] * Tm[cols, j]
    return out


def top_k_block(U: np.ndarray, Tm: np.ndarray, k: int, excluded: np.ndarray | None = None,
                floor: np.ndarray | None = None, longest: float | None = None):
    """Top ``k`` columns of ``U @ Tm.T`` per row, exact, ties by column index.

    ``Tm`` rows must be in item-id order. ``excluded`` is an optional boolean
    ``(rows, items)`` mask. Returns ``(offsets, cols, scores, n_candidates)`` in
    list-array form: row ``i`` owns ``cols[offsets[i]:offsets[i+1]]``. Scores under a row's
    ``floor`` may be left out; ``longest`` is the largest norm of a row of ``Tm``, if known.
    """
    b, n = U.shape[0], Tm.shape[0]
    if b == 0 or n == 0:
        zero = np.zeros(b, dtype=np.int64)
        return np.zeros(b + 1, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), zero
    approx = U @ Tm.T
    if excluded is not None:
        approx[excluded] = -np.inf
        n_candidates = n - excluded.sum(axis=1)
    else:
        n_candidates = np.full(b, n, dtype=np.int64)
    length = np.minimum(k, n_candidates)
    # BLAS may differ from the exact sum by at most delta per score; every item of
    # the exact top k has an approximate score within 2 * delta of the k-th one.
    longest = np.linalg.norm(Tm, axis=1).max() if longest is None else longest
    delta = (U.shape[1] + 2) * _EPS * np.linalg.norm(U, axis=1) * longest + np.finfo(np.float64).tiny
    candidate = None
    if floor is not None and np.isfinite(floor).all():
        candidate = approx >= (floor - delta)[:, None]
    if candidate is None or np.count_nonzero(candidate) > 2 * k * b:
        kth = np.partition(approx, n - k, axis=1)[:, n - k] if k < n else np.full(b, -np.inf)
        candidate = approx >= (kth - 2.0 * delta)[:, None]
        if excluded is not None:
            candidate &= ~excluded
    rows, cols = np.divmod(np.flatnonzero(candidate), n)
    scores = exact_scores(U, Tm, rows, cols)
    order = np.lexsort((cols, -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    counts = np.bincount(rows, minlength=b)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    position = np.arange(len(rows)) - starts[rows]
    keep = position < length[rows]
    offsets = np.concatenate(([0], np.cumsum(np.minimum(counts, length))))
    return offsets.astype(np.int64), cols[keep], scores[keep], n_candidates


def _matrix(values: pa.ListArray, rank: int, what: str) -> np.ndarray:
    lengths = pc.list_value_length(values).to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths.min() != rank or lengths.max() != rank):
        raise ValueError(f"{what} vectors must all have length {rank}, found {lengths.min()}..{lengths.max()}")
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not np.isfinite(flat).all():
        raise ValueError(f"{what} vectors hold values that are not finite")
    return flat.reshape(len(values), rank)


class _ItemMatrix:
    """Item vectors of one model, rows sorted by item id."""

    def __init__(self, ids: pa.Array, vectors: pa.ListArray):
        order = pc.sort_indices(ids)
        self.ids = ids.take(order)
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        self.rank = int(lengths.max()) if len(lengths) else 0
        self.matrix = _matrix(vectors.take(order), self.rank, "item")

    @cached_property
    def longest(self) -> float:
        return float(np.linalg.norm(self.matrix, axis=1).max())

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.ids.to_pandas())

    def mask(self, excluded_lists: pa.ListArray) -> np.ndarray:
        b = len(excluded_lists)
        mask = np.zeros((b, len(self.ids)), dtype=bool)
        if b == 0:
            return mask
        lengths = pc.fill_null(pc.list_value_length(excluded_lists), 0).to_numpy(zero_copy_only=False)
        flat = excluded_lists.flatten().to_pandas()
        where = self.index.get_indexer(flat)
        owner = np.repeat(np.arange(b), lengths)
        hit = where >= 0
        mask[owner[hit], where[hit]] = True
        return mask


def _score_users(users: pa.Table, parts: Iterable[_ItemMatrix], k: int, exclude: str | None,
                 block_elems: int, user_col: str, item_type: pa.DataType) -> pa.RecordBatch:
    """Score one model's users against its items; return list columns per user.

    ``parts`` hold the items in ascending order of their ids. A score has to pass a user's
    ``k``-th best of earlier parts, which leaves few candidates in later ones.
    """
    n = users.num_rows
    feats = users.column("features").combine_chunks()
    excl = users.column(exclude).combine_chunks() if exclude else None
    U, floor, n_cand = None, np.full(n, -np.inf), np.zeros(n, dtype=np.int64)
    owner, scores, items = np.zeros(0, dtype=np.int64), np.zeros(0), pa.array([], type=item_type)
    for item in parts:
        if n == 0 or len(item.ids) == 0:
            continue
        if U is None or U.shape[1] != item.rank:
            U = _matrix(feats, item.rank, "user")
        step = max(1, block_elems // len(item.ids))
        owners, cols, found = [owner], [], [scores]
        for start in range(0, n, step):
            stop = min(n, start + step)
            mask = item.mask(excl.slice(start, stop - start)) if excl is not None else None
            o, c, s, nc = top_k_block(U[start:stop], item.matrix, k, mask, floor[start:stop], item.longest)
            owners.append(np.repeat(np.arange(start, stop), np.diff(o)))
            cols.append(c)
            found.append(s)
            n_cand[start:stop] += nc
        owner, scores = np.concatenate(owners), np.concatenate(found)
        items = pa.concat_arrays([items, item.ids.take(pa.array(np.concatenate(cols), type=pa.int64())).cast(item_type)])
        order = np.lexsort((-scores, owner))  # stable: of equal scores the smaller id stays first
        counts = np.bincount(owner, minlength=n)
        position = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = order[position < k]
        owner, scores, items = owner[order], scores[order], items.take(pa.array(order))
        counts = np.minimum(counts, k)
        full = counts == k
        floor[full] = scores[np.cumsum(counts)[full] - 1]
    off = pa.array(np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))), type=pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            users.column("model_name").combine_chunks(),
            users.column(user_col).combine_chunks(),
            pa.ListArray.from_arrays(off, items),
            pa.ListArray.from_arrays(off, pa.array(scores, type=pa.float64())),
            pa.array(n_cand, type=pa.int32()),
        ],
        names=["model_name", user_col, "items", "scores", "n_candidates"],
    )


def _output_schema(users: DataFrame, items: DataFrame, user_col: str, item_col: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField(user_col, users.schema[user_col].dataType),
            T.StructField("items", T.ArrayType(items.schema[item_col].dataType)),
            T.StructField("scores", T.ArrayType(T.DoubleType())),
            T.StructField("n_candidates", T.IntegerType()),
        ]
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64()}[type(dt)]


def top_k(users: DataFrame, items: DataFrame, k: int, *, user_col: str = "user_id",
          item_col: str = "track_id", exclude: str | None = None,
          block_elems: int = DEFAULT_BLOCK_ELEMS, plan: str = "auto",
          user_side: int = DEFAULT_USER_SIDE, item_side: int = DEFAULT_ITEM_SIDE) -> DataFrame:
    """Top ``k`` items per (model, user).

    ``users``: ``model_name, <user_col>, features`` and optionally ``exclude``, an
    array of item ids to leave out for that user. ``items``: ``model_name,
    <item_col>, features``, one row per model and item. Returns ``model_name,
    <user_col>, items, scores, n_candidates``: the list of ``min(k, candidates)`` item
    ids best first, their exact scores, and the number of candidate items.

    ``plan`` is ``auto`` (broadcast when the item vectors fit the budget), ``broadcast``
    (an error when they don't) or ``blocked``; ``user_side`` bounds the users whose lists a task
    holds at once, and ``item_side`` the items it reads at once in the blocked plan.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cols = ["model_name", user_col, "features"] + ([exclude] if exclude else [])
    spark = users.sparkSession
    # Scoring costs about (items x rank) multiply-adds per user row, far more than
    # moving the row, so user rows are hash-spread before scoring, over as many tasks as
    # the session shuffles into; adaptive execution would merge such small rows.
    users = users.select(*cols).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "model_name", user_col)
    items = items.select("model_name", item_col, "features")
    ship_package(spark)
    if plan not in ("auto", "broadcast", "blocked"):
        raise ValueError(f"unknown plan {plan!r}")
    return _top_k_packed(users, items, k, user_col, item_col, exclude, block_elems, user_side, item_side, plan)


def pack_models(sizes: dict[str, int], budget: int) -> tuple[list[list[str]], list[str]]:
    """Group models so that each group's item matrices fit ``budget`` bytes (first fit
    by decreasing size); models that alone exceed it are returned separately."""
    groups: list[tuple[int, list[str]]] = []
    oversized = []
    for name, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        if size > budget:
            oversized.append(name)
            continue
        for i, (used, members) in enumerate(groups):
            if used + size <= budget:
                groups[i] = (used + size, members + [name])
                break
        else:
            groups.append((size, [name]))
    return [members for _, members in groups], oversized


def model_bytes(items: DataFrame) -> dict[str, int]:
    """Estimated memory of each model's item vectors."""
    per_model = items.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("features")), F.lit(0)).alias("elems")
    ).collect()
    return {r["model_name"]: 8 * int(r["elems"]) + 48 * int(r["n"]) for r in per_model}


def _top_k_packed(users, items, k, user_col, item_col, exclude, block_elems, user_side, item_side, plan) -> DataFrame:
    """Broadcast plan per group of models whose item matrices fit the budget together;
    blocked plan for any model too large to broadcast on its own.

    With more than one group, each is finished and its broadcast removed before the next,
    so executors never hold more than the budget.
    """
    spark = users.sparkSession
    sizes = model_bytes(items)
    groups, oversized = ([], sorted(sizes)) if plan == "blocked" else pack_models(sizes, broadcast_limit(spark))
    if oversized and plan == "broadcast":
        raise ValueError(f"item vectors exceed the broadcast budget: {', '.join(oversized)}")
    if len(groups) <= 1 and not oversized:
        return _top_k_broadcast(users, items, k, user_col, item_col, exclude, block_elems, user_side)[0]
    parts = []
    for members in groups:
        pick = F.col("model_name").isin(members)
        part, shared = _top_k_broadcast(users.where(pick), items.where(pick), k, user_col, item_col, exclude, block_elems, user_side)
        table = scratch_path(spark, "top-k")
        part.write.parquet(table)
        shared.destroy()
        parts.append(spark.read.schema(part.schema).parquet(table))
    for name in oversized:
        pick = F.col("model_name") == name
        parts.append(_top_k_blocked(users.where(pick), items.where(pick), k, user_col, item_col, exclude,
                                    block_elems, user_side, item_side))
    # Users of a model without item vectors still get their (empty) list.
    known = F.col("model_name").isin(list(sizes))
    parts.append(_top_k_broadcast(users.where(~known), items.where(F.lit(False)), k, user_col, item_col,
                                  exclude, block_elems, user_side)[0])
    return reduce(DataFrame.unionByName, parts)


def _top_k_broadcast(users, items, k, user_col, item_col, exclude, block_elems, user_side) -> tuple[DataFrame, Broadcast]:
    """The lists, and the broadcast item vectors they need until they have been computed."""
    spark = users.sparkSession
    table = items.toArrow()
    matrices = {}
    if table.num_rows:
        models = table.column("model_name").to_numpy(zero_copy_only=False)
        for m in np.unique(models):
            sel = pa.array(np.nonzero(models == m)[0])
            matrices[str(m)] = (
                table.column(item_col).combine_chunks().take(sel),
                table.column("features").combine_chunks().take(sel),
            )
    shared = spark.sparkContext.broadcast(matrices)
    schema = _output_schema(users, items, user_col, item_col)
    item_type = _arrow_type(items.schema[item_col].dataType)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[str, _ItemMatrix] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            models = tbl.column("model_name").to_numpy()
            for m in np.unique(models):
                m = str(m)
                if m not in built and m in shared.value:
                    built[m] = _ItemMatrix(*shared.value[m])
                part = tbl.filter(pc.equal(tbl.column("model_name"), m))
                for start in range(0, part.num_rows, user_side):
                    yield _score_users(part.slice(start, user_side), [built[m]] if m in built else [], k, exclude,
                                       block_elems, user_col, item_type)

    return users.mapInArrow(score, schema), shared


def _top_k_blocked(users, items, k, user_col, item_col, exclude, block_elems, user_side, item_side) -> DataFrame:
    """Lists of one model's users; its item vectors are read by the tasks, a file at a time."""
    spark = users.sparkSession
    table = scratch_path(spark, "item-vectors")
    n_files = max(1, math.ceil(items.count() / item_side))
    items.select(item_col, "features").repartitionByRange(n_files, item_col).sortWithinPartitions(item_col).write.parquet(table)
    files = sorted(spark.read.parquet(table).inputFiles())  # in order of their ids
    schema = _output_schema(users, items, user_col, item_col)
    item_type = _arrow_type(items.schema[item_col].dataType)

    def stored() -> Iterator[_ItemMatrix]:
        for file in files:
            store, path = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", file))
            with store.open_input_file(path) as source:
                part = pq.ParquetFile(source).read()
            yield _ItemMatrix(part.column(item_col).combine_chunks(), part.column("features").combine_chunks())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, user_side):
                part = pa.Table.from_batches([batch.slice(start, user_side)])
                yield _score_users(part, stored(), k, exclude, block_elems, user_col, item_type)

    return users.mapInArrow(score, schema)


def flatten(recs: DataFrame, user_col: str = "user_id", item_col: str = "track_id") -> DataFrame:
    """One row per (model, user, rank): the list position, item and score."""
    return recs.select(
        "model_name", user_col,
        F.posexplode(F.arrays_zip(F.col("items").alias(item_col), F.col("scores").alias("score"))),
    ).select(
        "model_name", user_col, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"col.{item_col}").alias(item_col), F.col("col.score").alias("score"),
    )


def nest(recs: DataFrame, item_col: str = "track_id") -> DataFrame:
    """The list as ``array<struct<item, score>>``, best first."""
    return recs.withColumn(
        "recommendations", F.arrays_zip(F.col("items").alias(item_col), F.col("scores").alias("score"))
    )
