"""Helpers for reading embedding columns that may contain null, non-finite or variable-length vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.tasks import target_partition_count

# Spark orders NaN above infinity, so it fails the comparison. A null component yields null, hence the coalesce.
IS_FINITE = "coalesce(forall(vector, x -> abs(x) < double('infinity')), false)"


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one row per ``id``, keeping the greatest ``vector``. Rows with a null id are dropped."""
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    partitioned = vectors.filter("id IS NOT NULL").repartition(
        target_partition_count(df), "id"
    )
    return partitioned.groupBy("id").agg(F.max("vector").alias("vector"))


def padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, right-padding shorter ones with zeros."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(combined), width))
    matrix[np.arange(width) < combined.value_lengths().to_numpy()[:, None]] = (
        combined.flatten().to_numpy()
    )
    return matrix
