"""Compute the leading singular vector of a sparse matrix with any number of rows.

Each row stores its column indices in `places` and its entries in `values`. Only vectors with one
entry per column are collected to the driver, so the number of columns must be bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_SIZE = 8
_RETAINED_BASIS_SIZE = 4 * _BLOCK_SIZE
_MAX_PASSES = 200
# Target error bound for the vector, and the rounding error of double-precision sums.
_TOLERANCE = 1e-5
_EPSILON = 1e-12


def to_coo_entries(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to COO format: row indices, column indices and values."""
    row_indices = np.arange(len(batch)).repeat(
        pc.list_value_length(batch["places"]).to_numpy()
    )
    return (
        row_indices,
        pc.list_flatten(batch["places"]).to_numpy(),
        pc.list_flatten(batch["values"]).to_numpy(),
    )


def get_used_column_indices(matrix: DataFrame) -> np.ndarray:
    """Return the sorted indices of non-empty columns. Only these are used, so gaps between indices cost nothing."""
    return np.sort(
        matrix.select(F.explode("places").alias("place"))
        .distinct()
        .toArrow()["place"]
        .to_numpy()
    )


def _gram_product(
    matrix: DataFrame, column_indices: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ vectors` in one pass over the rows of the matrix A."""
    num_cols = len(vectors)
    product_cols = [f"product_{i}" for i in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros(vectors.T.shape)
        for batch in batches:
            rows, cols, values = to_coo_entries(batch)
            compact_cols = column_indices.searchsorted(cols)
            for product, vector in zip(products, vectors.T):
                projections = np.bincount(rows, values * vector[compact_cols])
                product += np.bincount(
                    compact_cols, values * projections[rows], num_cols
                )
        nonzero_cols = np.flatnonzero(products.any(axis=0))
        yield pa.record_batch(
            [nonzero_cols, *products[:, nonzero_cols]], ["column", *product_cols]
        )

    output_schema = ", ".join(
        ["column long", *(f"{name} double" for name in product_cols)]
    )
    partial_sums = matrix.select("places", "values").mapInArrow(
        multiply_partition, output_schema
    )
    totals = (
        partial_sums.groupBy("column")
        .agg(*(F.sum(name).alias(name) for name in product_cols))
        .toArrow()
    )
    result = np.zeros(vectors.shape)
    result[totals["column"].to_numpy()] = np.stack(
        [totals[name].to_numpy() for name in product_cols], axis=1
    )
    return result


def compute_top_singular_vector(
    matrix: DataFrame, column_indices: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest squared singular value and its unit right singular vector, aligned with `column_indices`.

    Uses a restarted block Krylov method: each pass multiplies the residuals of the leading Ritz
    vectors, until the first residual is small relative to the gap between the top two eigenvalues.
    """
    num_cols = len(column_indices)
    basis = products = np.zeros((num_cols, 0))
    block = np.random.default_rng(0).standard_normal(
        (num_cols, min(_BLOCK_SIZE, num_cols))
    )
    for _ in range(_MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, _gram_product(matrix, column_indices, block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:_RETAINED_BASIS_SIZE]
        eigvecs = eigvecs[:, ::-1][:, :_RETAINED_BASIS_SIZE]
        basis = basis @ eigvecs
        products = products @ eigvecs
        block = (products - basis * eigvals)[:, :_BLOCK_SIZE]
        eigengap = eigvals[0] - eigvals[1:].max(initial=0)
        if np.linalg.norm(block[:, 0]) <= max(
            _TOLERANCE * eigengap, _EPSILON * eigvals[0]
        ):
            return float(eigvals[0]), basis[:, 0]
    raise ArithmeticError(f"No leading direction stood out after {_MAX_PASSES} passes.")


def with_projection(
    matrix: DataFrame,
    column_indices: np.ndarray,
    direction: np.ndarray,
    output_col: str,
) -> DataFrame:
    """Replace `places` and `values` with `output_col`, the dot product of each row and `direction`."""
    output_schema = (
        matrix.drop("places", "values")
        .withColumn(output_col, F.lit(None).cast("double"))
        .schema
    )

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cols, values = to_coo_entries(batch)
            products = np.bincount(
                rows, values * direction[column_indices.searchsorted(cols)], len(batch)
            )
            yield batch.drop_columns(["places", "values"]).append_column(
                output_col, pa.array(products)
            )

    return matrix.mapInArrow(project_partition, output_schema)
