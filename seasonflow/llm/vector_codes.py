"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learnt by k-means on whole numbers, so results are exact and the
same on every run. All vectors take part in every round. A vector part keeps two
distances from the last time it was compared with all entries, to its own and to
the second nearest, and the number of that round. Since the codebooks of all
rounds are at hand, a later round knows how far each entry lies from where it was
then. That net way is never longer, and often much shorter, than the sum of the
steps. Only parts for which it leaves a doubt are compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.tables import read_table, replace_table

#: A component's whole number is this many times the component, rounded down.
SCALE = 4096
#: Components of this size or more would not leave room for exact sums of squares.
TOO_LARGE = 16384
#: Distances are rounded to 53 bits; bounds closer than this share don't decide.
DOUBT = 1e-9

STATE = "vec_id long, label string, vector array<int>, codes binary, compared binary, bounds array<double>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.shape[1]).cast(pa.list_(kind))


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((vectors[:, None, :].astype(np.int64) - entries) ** 2).sum(axis=2)


def reassigned(
    part: np.ndarray, history: np.ndarray, code: np.ndarray, compared: np.ndarray, own: np.ndarray, second: np.ndarray
) -> int:
    """Bring the codes of one part of all vectors up to the last codebook of the history.

    ``own`` and ``second`` are the distances to the own and the second nearest
    entry in the codebook number ``compared``. All four are changed in place.
    Returns how many vectors had to be compared with all entries.
    """
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2))
    others = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
    others[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    farthest = others.max(axis=2)
    at_most = own + moved[compared, code]
    at_least = second - farthest[compared, code]
    doubt = np.flatnonzero(~(at_most * (1 + DOUBT) < at_least * (1 - DOUBT)))
    if len(doubt):
        distances = squared_distances(part[doubt], history[-1])
        code[doubt] = distances.argmin(axis=1)  # the first of equals
        nearest = np.sort(distances, axis=1)[:, :2] ** 0.5
        own[doubt] = nearest[:, 0]
        second[doubt] = nearest[:, 1] if nearest.shape[1] > 1 else np.inf
        compared[doubt] = len(history) - 1
    return len(doubt)


def _recoded(history: np.ndarray, cuts: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts, width = len(cuts), history.shape[2]

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, bounds = _matrix(batch["vector"], width), _matrix(batch["bounds"], 2 * parts).copy()
            codes, compared = (_bytes(batch[name], parts).astype(np.int64) for name in ("codes", "compared"))
            for p, columns in enumerate(cuts):
                state = codes[:, p], compared[:, p], bounds[:, p], bounds[:, parts + p]
                reassigned(vectors[:, columns], history[:, :, columns], *state)
            changed = [_binary(codes), _binary(compared), _lists(bounds, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *changed], names=batch.schema.names)

    return recode


def _sums(entries: int, width: int, cuts: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((entries, width), np.int64), np.zeros((entries, width), np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch["vector"], width), _bytes(batch["codes"], len(cuts))
            for p, columns in enumerate(cuts):
                chosen = (codes[:, p] == np.arange(entries)[:, None]).astype(np.float64)
                totals[:, columns] += (chosen @ vectors[:, columns]).astype(np.int64)  # exact below 2**53
                members[:, columns] += chosen.sum(axis=1).astype(np.int64)[:, None]
        entry, place = np.indices(totals.shape)
        columns = [pa.array(x.ravel(), pa.int64()) for x in (entry, place, totals, members)]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "place", "total", "members"])

    return summed


def _coded(codebook: np.ndarray, cuts: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, codes = _matrix(batch["vector"], codebook.shape[1]), _bytes(batch["codes"], len(cuts))
            nearest = np.hstack([codebook[codes[:, p]][:, columns] for p, columns in enumerate(cuts)])
            error = ((vectors - nearest) ** 2).sum(axis=1)
            named = pa.array([row.tobytes().hex() for row in codes], pa.string())
            columns = [batch["vec_id"], batch["label"], named, pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return finish


def whole_vectors(embeddings: DataFrame, label: str) -> DataFrame:
    """vec_id, label and the vectors as whole numbers, without those that can't be coded."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)) & (F.size(vector) > 0)
    scaled = F.transform(vector, lambda x: F.floor(x * SCALE).cast("int"))
    rows = embeddings.filter(usable).select(
        F.col("vec_id").cast("long"), F.col(label).cast("string").alias("label"), scaled.alias("vector")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (sizes.size if sizes else 0))


def compress(
    embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, label: str = "label"
) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for every vector that can be coded.

    A code has two hex digits for each part. ``error`` is the squared distance
    between a vector and what its code stands for, in whole numbers, and
    ``label_error`` its sum over all vectors of the label. The last column names
    the codebooks by their content. ``entries`` is 256 at most.

    Left out are vectors that are null or empty, have null, non-finite or very
    large components (16384 and above), or another length than most. If the
    length is no multiple of ``parts``, the first parts are one longer. With
    fewer vectors than ``entries`` the codebooks are as small. Rows that share
    an id are coded each for itself. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings, label)
    first = np.array([r.vector for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()])
    if not len(first):
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    width = first.shape[1]
    cuts = np.array_split(np.arange(width), parts)
    history = first.astype(np.int64)[None]
    none = F.lit(bytes(parts))
    unknown = F.array_repeat(F.lit(float("inf")), parts), F.array_repeat(F.lit(float("-inf")), parts)
    state = rows.withColumns({"codes": none, "compared": none, "bounds": F.concat(*unknown)})
    folder = None
    for _ in range(rounds):
        state, folder = replace_table(state.mapInArrow(_recoded(history, cuts), STATE), "vector-codes", folder)
        sums = state.select("vector", "codes").mapInArrow(
            _sums(len(first), width, cuts), "entry long, place long, total long, members long"
        )
        codebook = history[-1].copy()
        # One row for each number in the codebooks.
        for r in sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("n")).collect():
            if r.n:
                codebook[r.entry, r.place] = r.total // r.n
        history = np.concatenate([history, codebook[None]])
    state, _ = replace_table(state.mapInArrow(_recoded(history, cuts), STATE), "vector-codes", folder)
    coded = state.mapInArrow(_coded(history[-1], cuts), "vec_id long, label string, code string, error long")
    labels = coded.groupBy(F.col("label").alias("named")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for columns in cuts for entry in history[-1] for x in entry[columns])
    return coded.join(labels, F.col("label").eqNullSafe(F.col("named"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding."""
    return compress(read_table(spark, data_dir, "embeddings"))
