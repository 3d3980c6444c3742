"""Exact per-row Shapley contributions for the boosted trees (Lundberg et al. 2020).

A feature outside the coalition follows each split in proportion to the training rows. For one leaf,
the Shapley sum over coalitions is then the integral over t from 0 to 1 of a polynomial with one factor
per other feature on the path: t if the row satisfies that feature's splits, plus (1 - t) times the
fraction of training rows that do. Gauss-Legendre quadrature evaluates the integral exactly.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.functions.literals import double_literal
from salesfloor.models.boosting import complete_inputs, with_vector
from salesfloor.models.encoding import ENCODED_COLUMN
from salesfloor.models.leaves import Leaf, broadcast_nodes, input_matrix, leaves_of
from salesfloor.models.productivity import ProductivityModel
from salesfloor.session import register_pickle_by_value, repartition_evenly
from salesfloor.settings import PREDICTION_COLUMN

register_pickle_by_value(__name__)


def compute_shapley_contributions(
    model: ProductivityModel, features: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_columns`` plus ``predicted``, ``base_value`` and ``contribution_<feature>`` columns.

    The base value and the contributions sum to the prediction, or to its logarithm for a Tweedie
    model.
    """
    feature_names = model.encoder.column_names
    nodes = broadcast_nodes(model.nodes())
    base_value = model.trees.base_score + sum(
        leaf.value * leaf.share.prod() for leaf in leaves_of(nodes.value)
    )

    @F.arrow_udf("array<double>")
    def shapley_udf(batch: pa.Array) -> pa.Array:
        contributions = _compute_contribution_matrix(
            input_matrix(batch), leaves_of(nodes.value)
        ).T
        return pa.ListArray.from_arrays(
            np.arange(0, contributions.size + 1, len(feature_names)),
            contributions.ravel(),
        )

    encoded_df = repartition_evenly(
        model.encoder.encode(features).select(*passthrough_columns, ENCODED_COLUMN)
    )
    explained_df = encoded_df.withColumn(
        "_shares", shapley_udf(complete_inputs(len(feature_names)))
    )
    return model.trees.predict(with_vector(explained_df, model.encoder)).selectExpr(
        *passthrough_columns,
        PREDICTION_COLUMN,
        f"{double_literal(base_value)} AS base_value",
        *(
            f"_shares[{i}] AS contribution_{name}"
            for i, name in enumerate(feature_names)
        ),
    )


def _compute_contribution_matrix(
    feature_matrix: np.ndarray, leaves: Iterable[Leaf]
) -> np.ndarray:
    """Return the Shapley contributions as an array with the same shape as ``feature_matrix``.

    A leaf's contribution depends only on which of its split conditions a row satisfies, so it is
    precomputed for each bitmask of conditions and then looked up per row.
    """
    contributions = np.zeros(feature_matrix.shape)
    quadrature_rules = [
        np.polynomial.legendre.leggauss(depth // 2 + 1)
        for depth in range(len(feature_matrix) + 1)
    ]
    for leaf in leaves:
        points, weights = quadrature_rules[len(leaf.inputs)]
        t = (points[:, None, None] + 1) / 2
        bit_positions = np.arange(len(leaf.inputs), dtype=np.int32)[:, None]
        mask_bits = np.arange(2 ** len(leaf.inputs)) >> bit_positions & 1
        factors = t * mask_bits + (1 - t) * leaf.share[:, None]
        integrals = np.tensordot(
            weights / 2, factors.prod(axis=1, keepdims=True) / factors, 1
        )
        lookup_tables = leaf.value * (mask_bits - leaf.share[:, None]) * integrals

        row_masks = (leaf.limits_met(feature_matrix) << bit_positions).sum(axis=0)
        for feature_index, lookup_table in zip(leaf.inputs, lookup_tables, strict=True):
            contributions[feature_index] += lookup_table[row_masks]
    return contributions
