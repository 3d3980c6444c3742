"""Weighted cross products (the Gram matrix), computed in one pass over the rows per least-squares step."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def cross_products(
    rows: DataFrame, terms: Sequence[str], weight: str = "1"
) -> np.ndarray:
    """Return the matrix of ``sum(weight * a * b)`` for every pair of the SQL ``terms``, which must be non-null.

    Each task computes a partial matrix for its partition, and Spark sums the partial matrices.
    """
    n_terms = len(terms)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, n_terms))
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            total += (values[1:] * values[0]) @ values[1:].T
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    term_values = rows.selectExpr(
        *(f"double({term}) AS v{i}" for i, term in enumerate([weight, *terms]))
    )
    cells = (
        term_values.mapInArrow(compute_partial_products, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    products = np.zeros(n_terms * n_terms)
    for cell, total in cells.collect():
        products[cell] = total
    return products.reshape(n_terms, n_terms)
