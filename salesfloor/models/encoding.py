"""Encode model inputs as numeric features, fitting on training rows only.

Categories are target encoded: each gets its mean target, shrunk towards the overall mean according to
its variance and row count (empirical Bayes, Micci-Barreca 2001). To avoid target leakage, training rows
are split into consecutive blocks and each block is encoded using only the other blocks.
The encodings stay in a DataFrame because their cardinality grows with the number of associates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.arithmetic import bucketize, weighted_blend, flag, ratio
from salesfloor.functions.literals import array_of, double_literal, text_literal
from salesfloor.models.inputs import MODEL_INPUTS, ModelInput
from salesfloor.operators.distributions import BoxPlot
from salesfloor.operators.grouping import aggregate, unpivot_columns
from salesfloor.operators.joins import broadcast_if_small, join_lookup, table_size_expr
from salesfloor.operators.ordering import NumberedRows
from salesfloor.session import run_concurrently
from salesfloor.settings import ASSOCIATE_KEYS, TARGET_COLUMN
from salesfloor.sources.filesystem import Location
from salesfloor.sources.schemas import require_columns
from salesfloor.workspace import materialize

ENCODED_COLUMN = "encoded_inputs"
N_BLOCKS = 3
# Hourly sales above this level are not plausible for an associate over several weeks.
MAX_PLAUSIBLE_LEVEL = 2000

_CATEGORY_SCHEMA = "feature string, category string, n_rows bigint, category_mean double, encodings array<double>"


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder.

    Attributes:
        categories: One row per ``feature`` and ``category``. Entry 0 of its ``encodings`` is fitted
            on all training rows, and entry ``b`` on all except block ``b``.
        target_means: The fallback values for unseen categories, in the same order as the encodings.
        seen_levels: The one-hot columns whose level occurred in training.
        table_bytes: The measured size in bytes of each feature's lookup table.
        with_nulls: The indices of the encoded inputs that were null in any training row.
    """

    inputs: Sequence[ModelInput]
    categories: DataFrame
    target_means: Sequence[float | None]
    seen_levels: Sequence[str]
    table_bytes: Mapping[str, int]
    with_nulls: Sequence[int]

    @property
    def column_names(self) -> list[str]:
        """The names of the features produced by :meth:`encode`, in order."""
        return get_encoded_names(self.inputs)

    def encode(self, rows: DataFrame, held_out_block: str = "0") -> DataFrame:
        """Add the ``encoded_inputs`` array. Unseen categories get the mean; null numeric inputs stay null."""
        require_columns(
            rows, [model_input.name for model_input in self.inputs], "model input"
        )
        categorical = _filter_by_encoding(self.inputs, "target")
        rows = rows.selectExpr(
            "*", *(f"{c.typed} AS _category_{c.name}" for c in categorical)
        )
        for name in (model_input.name for model_input in categorical):
            join_key = f"_category_{name}"
            lookup = self._table(name).selectExpr(
                f"category AS {join_key}", f"encodings AS _enc_{name}"
            )
            rows = join_lookup(rows, lookup, [join_key], nulls_match=True)
        temp_columns = [
            f"_{kind}_{c.name}" for c in categorical for kind in ("category", "enc")
        ]
        encoded = array_of(self._rules(held_out_block))
        return rows.selectExpr("*", f"{encoded} AS {ENCODED_COLUMN}").drop(
            *temp_columns
        )

    def encode_training_rows(self, train: NumberedRows) -> DataFrame:
        """Add ``block_nbr`` and out-of-fold ``encoded_inputs`` to the rows the encoder was fitted on."""
        return self.encode(_with_block_nbr(train), "block_nbr")

    def named_columns(self) -> list[str]:
        """Return SQL expressions that unpack ``encoded_inputs`` into columns."""
        return [
            f"{ENCODED_COLUMN}[{i}] AS {name}"
            for i, name in enumerate(self.column_names)
        ]

    def category_levels(self) -> DataFrame:
        """Return each category's row count, mean target and encoded value, along with the global mean."""
        return self.categories.selectExpr(
            "* EXCEPT (encodings)",
            f"{double_literal(self.target_means[0])} AS global_mean",
            "encodings[0] AS encoded_value",
        )

    def save(self, path: str) -> None:
        """Write the encoder to a new directory."""
        self.categories.write.parquet(f"{path}/categories")
        Location(self.categories.sparkSession, f"{path}/encoder.json").write_json(
            {
                "inputs": [asdict(model_input) for model_input in self.inputs],
                "target_means": self.target_means,
                "seen_levels": self.seen_levels,
                "table_bytes": self.table_bytes,
                "with_nulls": self.with_nulls,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        metadata = Location(spark, f"{path}/encoder.json").read_json()
        inputs = [ModelInput(**fields) for fields in metadata.pop("inputs")]
        return cls(
            inputs,
            spark.read.schema(_CATEGORY_SCHEMA).parquet(f"{path}/categories"),
            **metadata,
        )

    def _table(self, feature: str) -> DataFrame:
        lookup = self.categories.filter(f"feature = '{feature}'")
        return broadcast_if_small(lookup, self.table_bytes.get(feature, 0))

    def _rules(self, held_out_block: str) -> list[str]:
        means = array_of(map(double_literal, self.target_means))
        return [
            *(
                f"coalesce(_enc_{c.name}, {means})[{held_out_block}]"
                for c in _filter_by_encoding(self.inputs, "target")
            ),
            *(
                f"double({c.typed})"
                for c in _filter_by_encoding(self.inputs, "numeric")
            ),
            *(
                f"double({flag(condition)})" if name in self.seen_levels else "0D"
                for name, condition in _one_hot_conditions(self.inputs).items()
            ),
        ]


def get_encoded_names(inputs: Sequence[ModelInput] = MODEL_INPUTS) -> list[str]:
    """Return the encoded feature names in order: target-encoded, numeric, then one-hot."""
    return [
        *(
            f"enc_{model_input.name}"
            for model_input in _filter_by_encoding(inputs, "target")
        ),
        *(model_input.name for model_input in _filter_by_encoding(inputs, "numeric")),
        *_one_hot_conditions(inputs),
    ]


def fit_encoder(
    train: NumberedRows, inputs: Sequence[ModelInput] = MODEL_INPUTS
) -> Encoder:
    """Fit the encodings for all features and blocks in one shuffle."""
    return _fit_target_encoder(_with_block_nbr(train), inputs, N_BLOCKS)


def fit_plain_encoder(
    train: DataFrame, inputs: Sequence[ModelInput] = MODEL_INPUTS
) -> Encoder:
    """Fit an encoder for use on new rows only. Without cross-fitting, ``train`` need not be ordered."""
    return _fit_target_encoder(train.selectExpr("*", "1 AS block_nbr"), inputs, 0)


def with_training_counts(
    rows: DataFrame, train: DataFrame, count_names: Mapping[str, str]
) -> DataFrame:
    """For each column in ``count_names``, add the number of training rows with the same value."""
    for column, count_name in count_names.items():
        rows = join_lookup(
            rows, aggregate(train, [column], **{count_name: "count(1)"}), [column]
        )
    return rows.fillna(0, list(count_names.values()))


def find_outlier_associate_levels(base: DataFrame, encoder: Encoder) -> DataFrame:
    """Return associates whose encoded value is implausibly high or an outlier among all associate-days."""
    associate_encodings = encoder.category_levels().filter(
        "feature = 'sales_associate'"
    )
    associates = aggregate(base, ASSOCIATE_KEYS, n_rows="count(1)").join(
        associate_encodings.selectExpr("category AS sales_associate", "encoded_value"),
        "sales_associate",
        "left",
    )
    level = f"coalesce(encoded_value, {double_literal(encoder.target_means[0])})"
    levels = materialize(
        associates.selectExpr(*ASSOCIATE_KEYS, f"{level} AS encoded_value", "n_rows")
    )
    implausible_column = f"above_{MAX_PLAUSIBLE_LEVEL}"
    return levels.selectExpr(
        "*",
        *BoxPlot.of(levels, "encoded_value", repeats="n_rows").fence_columns(),
        f"encoded_value > {MAX_PLAUSIBLE_LEVEL} AS {implausible_column}",
    ).filter(
        f"{implausible_column} OR encoded_value NOT BETWEEN lower_fence AND upper_fence"
    )


def _fit_target_encoder(
    rows: DataFrame, inputs: Sequence[ModelInput], n_blocks: int
) -> Encoder:
    moments = array_of(_out_of_fold_moments(block) for block in range(n_blocks + 1))
    seen_levels = array_of(
        f"if(bool_or({cond}), '{n}', NULL)"
        for n, cond in _one_hot_conditions(inputs).items()
    )
    indices = {
        c.name: get_encoded_names(inputs).index(c.name)
        for c in _filter_by_encoding(inputs, "numeric")
    }
    null_indices = array_of(
        f"if(bool_or({name} IS NULL), {index}, NULL)" for name, index in indices.items()
    )
    summary = aggregate(
        rows,
        [],
        moments=moments,
        seen=seen_levels,
        with_nulls=f"array_compact({null_indices})",
    )
    categorical_names = [
        model_input.name for model_input in _filter_by_encoding(inputs, "target")
    ]
    unpivoted = unpivot_columns(rows, categorical_names, TARGET_COLUMN, "block_nbr")

    def compute_category_moments() -> tuple[DataFrame, dict[str, int]]:
        table = materialize(aggregate(unpivoted, ["measure", "value"], moments=moments))
        return table, dict(
            aggregate(table, ["measure"], size=table_size_expr("value")).collect()
        )

    overall, (table, table_bytes) = run_concurrently(
        rows.sparkSession, summary.first, compute_category_moments
    )
    smoothed_means = (
        _smoothed_mean(f"moments[{b}]", m.mean, m.variance)
        for b, m in enumerate(overall.moments)
    )
    categories = table.selectExpr(
        "measure AS feature",
        "value AS category",
        "moments[0].n AS n_rows",
        "moments[0].mean AS category_mean",
        f"{array_of(smoothed_means)} AS encodings",
    )
    means = [block.mean for block in overall.moments]
    return Encoder(
        inputs,
        categories,
        means,
        list(filter(None, overall.seen)),
        table_bytes,
        overall.with_nulls,
    )


def _out_of_fold_moments(block: int) -> str:
    target = f"if(block_nbr = {block}, NULL, {TARGET_COLUMN})"
    return f"struct(count({target}) AS n, avg({target}) AS mean, var_pop({target}) AS variance)"


def _smoothed_mean(
    category_moments: str, overall_mean: float | None, overall_variance: float | None
) -> str:
    mean = double_literal(overall_mean)
    scaled_variance = f"{category_moments}.n * {double_literal(overall_variance)}"
    weight = ratio(scaled_variance, f"{scaled_variance} + {category_moments}.variance")
    return (
        f"coalesce({weighted_blend(weight, f'{category_moments}.mean', mean)}, {mean})"
    )


def _with_block_nbr(train: NumberedRows) -> DataFrame:
    block_size, remainder = divmod(train.count, N_BLOCKS)
    block_ends = accumulate(
        block_size + (block < remainder) for block in range(N_BLOCKS - 1)
    )
    edges = [(end, str(number)) for number, end in enumerate(block_ends, 1)]
    return train.rows.selectExpr(
        "*", f"{bucketize('row_position', edges, str(N_BLOCKS))} AS block_nbr"
    )


def _filter_by_encoding(
    inputs: Sequence[ModelInput], encoding: str
) -> list[ModelInput]:
    return [model_input for model_input in inputs if model_input.encoding == encoding]


def _one_hot_conditions(inputs: Sequence[ModelInput]) -> dict[str, str]:
    return {
        f"{model_input.prefix}_{level}": f"{model_input.typed} = {text_literal(level)}"
        for model_input in _filter_by_encoding(inputs, "one_hot")
        for level in model_input.levels
    }
