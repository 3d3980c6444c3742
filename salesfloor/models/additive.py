"""Additive Tweedie model that expresses log productivity as a sum of interpretable effects."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from salesfloor.functions.arithmetic import linear_combination
from salesfloor.functions.literals import double_literal
from salesfloor.models.crossed_effects import ID_COLUMNS, SLOPE
from salesfloor.models.splines import Spline
from salesfloor.models.tweedie_regression import WEEKDAY_TERMS
from salesfloor.operators.joins import join_lookup
from salesfloor.sources.filesystem import Location

CURVE_INPUTS = {"tenure": "ln_tenure", "start": "hours_since_open"}
EFFECTS = ("tenure", "start", "store", "associate", "calendar", "goal")
EFFECT_COLUMNS = tuple(f"{name}_effect" for name in EFFECTS)

_ID_EFFECT_SCHEMA = (
    "entity_kind string, entity_id string, effect double, variance double"
)


@dataclass(frozen=True)
class ModelForm:
    """Functional form of the tenure effect: spline or linear, with optional weekday and associate slopes."""

    curved_tenure: bool = True
    weekday_slopes: bool = False
    associate_slopes: bool = False


BASE_FORM = ModelForm()
CANDIDATE_FORMS = {
    "base": BASE_FORM,
    "linear_tenure": ModelForm(curved_tenure=False),
    "weekday_slopes": ModelForm(weekday_slopes=True),
    "associate_slopes": ModelForm(associate_slopes=True),
}


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix specification: the model terms and the centring and scaling parameters of their inputs."""

    curves: Mapping[str, Spline]
    goal_mean: float
    goal_spread: float
    tenure_mean: float
    form: ModelForm

    @property
    def terms(self) -> dict[str, list[str]]:
        """SQL expressions for each term's design columns, excluding the per-id random effects."""
        centred_goal = f"store_manager_goal - {double_literal(self.goal_mean)}"
        terms = {
            "intercept": ["1"],
            **{name: curve.basis() for name, curve in self.curves.items()},
            "calendar": [*WEEKDAY_TERMS.values(), "is_holiday_season"],
            "goal": [f"({centred_goal}) / {double_literal(self.goal_spread)}"],
        }
        if self.form.weekday_slopes:
            terms["weekday_slope"] = [
                f"{day} * {self._centred_tenure}" for day in WEEKDAY_TERMS.values()
            ]
        return terms

    @property
    def associate_slope(self) -> str | None:
        """SQL expression for the covariate of the per-associate random slope, or None if disabled."""
        return self._centred_tenure if self.form.associate_slopes else None

    @property
    def id_kinds(self) -> dict[str, str]:
        """Mapping from each random-effect term to its id column."""
        return ID_COLUMNS | (
            {SLOPE: ID_COLUMNS["associate"]} if self.associate_slope else {}
        )

    @property
    def columns(self) -> list[str]:
        """All design columns, in coefficient order."""
        return [column for columns in self.terms.values() for column in columns]

    @property
    def places(self) -> dict[str, slice]:
        """Mapping from each term to its slice of the coefficient vector."""
        term_bounds = pairwise(accumulate(map(len, self.terms.values()), initial=0))
        return {
            name: slice(*bounds)
            for name, bounds in zip(self.terms, term_bounds, strict=True)
        }

    @property
    def _centred_tenure(self) -> str:
        return f"(ln_tenure - {double_literal(self.tenure_mean)})"

    def with_id_effects(self, df: DataFrame, id_effects: DataFrame) -> DataFrame:
        """Add a ``<kind>_effect`` column for each term in :attr:`id_kinds`."""
        return self.apply_id_coefficients(self.with_id_coefficients(df, id_effects))

    def with_id_coefficients(self, df: DataFrame, id_effects: DataFrame) -> DataFrame:
        """Join the per-id coefficients. This first step of :meth:`with_id_effects` needs only the id columns."""
        for kind, key in self.id_kinds.items():
            lookup_df = id_effects.filter(f"entity_kind = '{kind}'").selectExpr(
                f"entity_id AS {key}", f"effect AS _{kind}"
            )
            df = join_lookup(df, lookup_df, [key])
        return df

    def apply_id_coefficients(self, df: DataFrame) -> DataFrame:
        """Convert joined coefficients to effects. This second step of :meth:`with_id_effects` needs no join."""
        effect_exprs = (
            f"coalesce(_{kind}, 0) * {self.associate_slope if kind == SLOPE else 1} AS {kind}_effect"
            for kind in self.id_kinds
        )
        return df.selectExpr("*", *effect_exprs).drop(
            *(f"_{kind}" for kind in self.id_kinds)
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive Tweedie model.

    Attributes:
        covariance: The posterior covariance of the design's ``coefficients``.
        degrees_of_freedom: The effective number of parameters in each term.
        squared_leverages: For each random-effect term, the sum of its effects' squared degrees of freedom.
        id_effects: ``effect`` and its ``variance`` per ``entity_kind`` and ``entity_id``.
    """

    design: DesignSpec
    coefficients: np.ndarray
    covariance: np.ndarray
    power: float
    dispersion: float
    degrees_of_freedom: Mapping[str, float]
    squared_leverages: Mapping[str, float]
    id_effects: DataFrame

    def effect(self, term: str) -> str:
        """Return the SQL expression for a design term's contribution to log productivity."""
        return linear_combination(
            self.coefficients[self.design.places[term]], self.design.terms[term]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``intercept``, each term's effect and ``fitted``. Unknown ids have an effect of 0."""
        intercept, *other_terms = self.design.terms
        effect_sum = " + ".join(
            f"{term}_effect" for term in (*other_terms, *self.design.id_kinds)
        )
        effects_df = self.design.with_id_effects(df, self.id_effects).selectExpr(
            "*",
            f"{self.effect(intercept)} AS intercept",
            *(f"{self.effect(term)} AS {term}_effect" for term in other_terms),
        )
        return effects_df.selectExpr("*", f"exp(intercept + {effect_sum}) AS fitted")

    def save(self, path: str, **metadata: object) -> None:
        """Save the model and any extra metadata to a new directory."""
        self.id_effects.write.parquet(f"{path}/id_effects")
        Location(self.id_effects.sparkSession, f"{path}/model.json").write_json(
            {
                "design": asdict(self.design),
                "coefficients": self.coefficients.tolist(),
                "covariance": self.covariance.tolist(),
                "power": self.power,
                "dispersion": self.dispersion,
                "degrees_of_freedom": self.degrees_of_freedom,
                "squared_leverages": self.squared_leverages,
                **metadata,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load a model written by :meth:`save`."""
        saved = Location(spark, f"{path}/model.json").read_json()
        if saved is None:
            raise FileNotFoundError(f"No complete model at {path}")
        curves = {
            name: Spline(**fields)
            for name, fields in saved["design"].pop("curves").items()
        }
        return cls(
            DesignSpec(
                curves, form=ModelForm(**saved["design"].pop("form")), **saved["design"]
            ),
            np.array(saved["coefficients"]),
            np.array(saved["covariance"]),
            saved["power"],
            saved["dispersion"],
            saved["degrees_of_freedom"],
            saved["squared_leverages"],
            spark.read.schema(_ID_EFFECT_SCHEMA).parquet(f"{path}/id_effects"),
        )
