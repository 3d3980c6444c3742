"""Crossed random effects for stores and associates, estimated jointly because associates can work in several stores.

Spark first aggregates the rows into *links*: totals per store-associate pair. Given the store effects,
each associate's effects have a closed form. Substituting it leaves one equation per store (the Schur
complement), in which single-store associates are absorbed into the diagonal once. Conjugate gradient
iterations then run on the links of the few multi-store associates, one Spark job per iteration, and
collect only a few sums to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from salesfloor.functions.arithmetic import all_not_null, money_sum, ratio
from salesfloor.functions.literals import array_of, double_literal
from salesfloor.models import ConvergenceError
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.operators.trailing import PRIOR_HOURS
from salesfloor.settings import STORE, TARGET_COLUMN
from salesfloor.workspace import LoopState, materialize

ID_COLUMNS = {"store": "store_number", "associate": "sales_associate"}
PAIR_KEY = tuple(ID_COLUMNS.values())
ENTITY_KEY = ("entity_kind", "entity_id")
SLOPE = "associate_slope"

_MAX_STEPS = 1000
# Window partitions stay small: an associate has at most one link per store, regardless of the row count.
_ASSOCIATE_WINDOW = "OVER (PARTITION BY sales_associate)"


@dataclass(frozen=True)
class CrossedSystem:
    """Weighted ridge regressions of one or more SQL ``responses`` on store and associate.

    Attributes:
        penalties: The ridge penalty for each kind of effect, as the weight of pseudo-observations at 0.
        slope: SQL expression for an input on which each associate also gets a random slope.
    """

    rows: DataFrame
    weight: str
    responses: Sequence[str]
    penalties: Mapping[str, float]
    slope: str | None = None

    @property
    def kinds(self) -> list[str]:
        """The kinds of effect, starting with the store effect."""
        return [*ID_COLUMNS, SLOPE] if self.slope else list(ID_COLUMNS)

    def solve(
        self,
        reduction: float,
        warm_start: DataFrame | None = None,
        output: LoopState | None = None,
    ) -> DataFrame:
        """Solve to the relative tolerance ``reduction``, starting from zero or the ``effects`` in ``warm_start``.

        Returns one row per ``entity_kind`` and ``entity_id``. For each response, it holds the entity's
        weighted ``totals``, its ``effects`` and the ``residual`` of its equation. ``variance`` is the
        entity's diagonal entry in the inverse of the system, ignoring coupling between stores.
        """
        link_table, store_table = LoopState(), LoopState()
        links = link_table.store(self._links(warm_start))
        stores = self._conjugate_gradients(links, reduction, store_table)
        solution = (output or LoopState()).store(self._entities(links, stores))
        link_table.release()
        store_table.release()
        return solution

    @property
    def _own(self) -> range:
        """The indices of the per-associate effects: the intercept and, optionally, the slope."""
        return range(len(self.kinds) - 1)

    def _each(self, build_expr: Callable[[int], str]) -> str:
        return array_of(map(build_expr, range(len(self.responses))))

    def _over_own(self, template: str) -> str:
        return f"({' + '.join(template.format(k=k) for k in self._own)})"

    def _links(self, warm_start: DataFrame | None) -> DataFrame:
        """Aggregate the rows into links, with ``weight_k`` and ``totals_k`` for each associate effect k.

        ``alone_k`` is that effect with the store effects fixed at ``start``, and ``share_k`` is how much
        it decreases per unit increase in the effect of the link's store.
        """
        weights = [
            " * ".join([f"double({self.weight})", *[f"({self.slope})"] * n])
            for n in range(3)
        ]
        moment_orders = range(2 * len(self._own) - 1)
        pairs = aggregate(
            self.rows,
            PAIR_KEY,
            **{f"weight_{n}": f"sum({weights[n]})" for n in moment_orders},
            **{
                f"totals_{k}": array_of(
                    f"sum({weights[k]} * ({r}))" for r in self.responses
                )
                for k in self._own
            },
        )
        start_expr = self._each(lambda _: "0D")
        if warm_start is not None:
            store_effects = warm_start.filter("entity_kind = 'store'").selectExpr(
                "entity_id AS store_number", "effects"
            )
            pairs = join_lookup(pairs, store_effects, STORE)
            start_expr = f"coalesce(effects, {start_expr})"

        def associate_residual_expr(k: int) -> str:
            return self._each(
                lambda j: f"sum(totals_{k}[{j}] - weight_{k} * start[{j}]) {_ASSOCIATE_WINDOW}"
            )

        with_associate_sums = pairs.selectExpr(
            "*", f"{start_expr} AS start"
        ).selectExpr(
            "*",
            f"count(1) {_ASSOCIATE_WINDOW} > 1 AS travels",
            *(f"sum(weight_{n}) {_ASSOCIATE_WINDOW} AS own_{n}" for n in moment_orders),
            *(f"{associate_residual_expr(k)} AS left_{k}" for k in self._own),
        )
        columns = [*PAIR_KEY, "start", "travels"]
        for k, inverse_row in enumerate(self._own_inverse()):
            share = " + ".join(
                f"{entry} * weight_{m}" for m, entry in enumerate(inverse_row)
            )
            conditional_effect = " + ".join(
                f"{entry} * left_{m}[j]" for m, entry in enumerate(inverse_row)
            )
            columns += [
                f"weight_{k}",
                f"totals_{k}",
                f"{inverse_row[k]} AS variance_{k}",
                f"{share} AS share_{k}",
            ]
            columns.append(
                f"transform(start, (_, j) -> {conditional_effect}) AS alone_{k}"
            )
        return with_associate_sums.selectExpr(*columns)

    def _own_inverse(self) -> list[list[str]]:
        """Return SQL for the inverse of one associate's penalised normal matrix."""
        intercept = f"(own_0 + {double_literal(self.penalties['associate'])})"
        if not self.slope:
            return [[f"1 / {intercept}"]]
        slope = f"(own_2 + {double_literal(self.penalties[SLOPE])})"
        determinant = f"({intercept} * {slope} - own_1 * own_1)"
        return [
            [f"{entry} / {determinant}" for entry in row]
            for row in ((slope, "-own_1"), ("-own_1", intercept))
        ]

    def _conjugate_gradients(
        self, links: DataFrame, reduction: float, store_table: LoopState
    ) -> DataFrame:
        """Solve the store equations by preconditioned conjugate gradients; ``shift`` is the change from ``start``."""
        penalty = double_literal(self.penalties["store"])

        def initial_residual_expr(j: int) -> str:
            associate_fit = self._over_own(f"weight_{{k}} * alone_{{k}}[{j}]")
            return f"sum(totals_0[{j}] - weight_0 * start[{j}] - {associate_fit}) - {penalty} * min(start[{j}])"

        absorbed_weight = self._over_own("weight_{k} * share_{k}")
        stores = aggregate(
            links,
            STORE,
            diagonal=f"sum(weight_0 - {absorbed_weight}) + {penalty}",
            undivided=f"sum(weight_0 - if(travels, 0, {absorbed_weight})) + {penalty}",
            residual=self._each(initial_residual_expr),
            shift=self._each(lambda _: "0D"),
        ).selectExpr("*", "transform(residual, r -> r / diagonal) AS direction")

        def update_expr(
            alias: str, base: str, step_sizes: np.ndarray, vector: str
        ) -> str:
            factors = array_of(map(double_literal, step_sizes))
            return f"transform({vector}, (along, j) -> {base} + {factors}[j] * along) AS {alias}"

        static_columns = (*STORE, "diagonal", "undivided")
        threshold = None
        for _ in range(_MAX_STEPS):
            stores = store_table.store(
                self._with_image(stores, links.filter("travels"))
            )
            inner_products = stores.selectExpr(
                self._each(lambda j: f"sum(residual[{j}] * residual[{j}] / diagonal)"),
                self._each(lambda j: f"sum(direction[{j}] * image[{j}])"),
                self._each(lambda j: f"sum(residual[{j}] * image[{j}] / diagonal)"),
                self._each(lambda j: f"sum(image[{j}] * image[{j}] / diagonal)"),
            ).first()
            norm_sq, curvature, cross_term, image_norm_sq = np.nan_to_num(
                np.array(inner_products, dtype=float)
            )
            step_size = _safe_divide(norm_sq, curvature)
            new_norm_sq = np.maximum(
                norm_sq - 2 * step_size * cross_term + step_size**2 * image_norm_sq, 0
            )
            stores = stores.selectExpr(
                *static_columns,
                "direction",
                update_expr("shift", "shift[j]", step_size, "direction"),
                update_expr("residual", "residual[j]", -step_size, "image"),
            )
            threshold = norm_sq * reduction**2 if threshold is None else threshold
            if (new_norm_sq <= threshold).all():
                return stores
            direction = update_expr(
                "direction",
                "residual[j] / diagonal",
                _safe_divide(new_norm_sq, norm_sq),
                "direction",
            )
            stores = stores.selectExpr(*static_columns, "shift", "residual", direction)
        raise ConvergenceError(
            f"The store effects had not settled after {_MAX_STEPS} steps"
        )

    def _with_image(self, stores: DataFrame, multi_store_links: DataFrame) -> DataFrame:
        """Add ``image``, the store system matrix times ``direction``, by summing per associate and then per store."""

        def coupling_expr(j: int) -> str:
            return self._over_own(
                f"weight_{{k}} * sum(share_{{k}} * direction[{j}]) {_ASSOCIATE_WINDOW}"
            )

        links_with_direction = join_lookup(
            multi_store_links, stores.select(*STORE, "direction"), STORE
        )
        link_coupling = links_with_direction.selectExpr(
            *STORE, f"{self._each(coupling_expr)} AS pull"
        )
        store_coupling = aggregate(
            link_coupling, STORE, pull=self._each(lambda j: f"sum(pull[{j}])")
        )
        image = "transform(direction, (along, j) -> undivided * along - coalesce(pull[j], 0)) AS image"
        return stores.join(store_coupling, list(STORE), "left").selectExpr(
            "* EXCEPT (pull)", image
        )

    def _entities(self, links: DataFrame, stores: DataFrame) -> DataFrame:
        """Explode each link into its store and associate contributions, and combine them in one aggregation."""
        zeros = self._each(lambda _: "0D")
        store_struct = f"""struct('store' AS entity_kind, store_number AS entity_id, totals_0 AS totals,
            zip_with(start, shift, (a, b) -> a + b) AS alone, {zeros} AS given_way, residual,
            1 / diagonal AS variance, 0D AS from_store)"""
        associate_structs = (
            f"""struct('{kind}' AS entity_kind, sales_associate AS entity_id, totals_{k} AS totals,
            alone_{k} AS alone, transform(shift, by -> share_{k} * by) AS given_way, {zeros} AS residual,
            variance_{k} AS variance, share_{k} * share_{k} / diagonal AS from_store)"""
            for k, kind in enumerate(self.kinds[1:])
        )
        return aggregate(
            join_lookup(links, stores, STORE).selectExpr(
                f"inline({array_of([store_struct, *associate_structs])})"
            ),
            ENTITY_KEY,
            totals=self._each(lambda j: f"sum(totals[{j}])"),
            effects=self._each(lambda j: f"min(alone[{j}]) - sum(given_way[{j}])"),
            residual=self._each(lambda j: f"min(residual[{j}])"),
            variance="min(variance) + sum(from_store)",
        )


def fit_store_and_associate_effects(
    rows: DataFrame, prior_hours: float = PRIOR_HOURS
) -> DataFrame:
    """Estimate each store's and associate's effect on hourly sales, relative to the hours-weighted overall mean."""
    pairs = materialize(
        aggregate(
            rows.filter(all_not_null(PAIR_KEY)),
            PAIR_KEY,
            n_rows="count(1)",
            hours="sum(goal_hours)",
            sales=f"sum(goal_hours * {TARGET_COLUMN})",
        )
    )
    mean = double_literal(
        pairs.selectExpr(ratio("sum(sales)", "sum(hours)")).first()[0]
    )
    centred = f"coalesce({ratio('sales', 'hours')} - {mean}, 0)"
    system = CrossedSystem(
        pairs, "hours", [centred], dict.fromkeys(ID_COLUMNS, prior_hours)
    )
    stack_args = ", ".join(f"'{kind}', {column}" for kind, column in ID_COLUMNS.items())
    entities = aggregate(
        pairs.selectExpr(
            f"stack(2, {stack_args}) AS (entity_kind, entity_id)", "n_rows", "hours"
        ),
        ENTITY_KEY,
        n_rows="sum(n_rows)",
        total_hours=money_sum("hours"),
    )
    return entities.join(system.solve(reduction=1e-7), list(ENTITY_KEY)).selectExpr(
        *ENTITY_KEY,
        "n_rows",
        "total_hours",
        f"{mean} AS overall_mean",
        "effects[0] AS effect",
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide, returning 0 for non-positive denominators, so an exactly solved response gets step size 0."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
