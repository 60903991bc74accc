"""An event probability model over categorical features, fitted using only aggregations.

The log-odds start at the base rate. Each feature in turn adds one effect per level, based on the residual between
the observed outcomes and the model's current predictions. Empirical Bayes shrinkage is applied to the residuals,
so rare levels and uninformative features have little or no effect on the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.functions.literals import Sql
from tillhouse.operators.joins import lookup_surrogate_keys
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.runtime import materialize

_MIN_PRIOR_ROWS = 2.0
_MAX_LOG_ODDS = 15.0
# Round scores to hide differences caused by floating-point summation order across tasks.
_DECIMAL_PLACES = 9


def _log_odds(probability: Sql) -> Sql:
    return f"ln({probability} / (1 - {probability}))"


def _feature_join_keys(features: Iterable[str]) -> dict[str, Sql]:
    """Return a hashed join key expression for each feature, treating null as a distinct level."""
    return {f"_{feature}_level": f"xxhash64({feature})" for feature in features}


@dataclass
class RateModel:
    """An additive log-odds model with one DataFrame per feature in `effects`.

    Effects stay distributed because features such as merchant and staff have unbounded cardinality.
    """

    base_log_odds: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, features: Sequence[str], id_col: str
    ) -> RateModel:
        """Fit on `train_df`, which should be a plain scan with a boolean `label_col`. List the strongest features first."""
        row_count, positive_count = aggregate(
            train_df, rows="count(*)", hits=f"count_if({label_col})"
        ).first()
        model = cls(math.log((positive_count + 1) / (row_count - positive_count + 1)))
        hot_keys = find_hot_keys(train_df, **_feature_join_keys(features))
        for feature in features:
            scored_df = model._with_chance(train_df, "_chance", hot_keys, id_col)
            model.effects[feature] = _fit_effects(scored_df, label_col, feature)
        return model

    def score(self, df: DataFrame, score_col: str, id_col: str) -> DataFrame:
        """Add `score_col`, a probability strictly between 0 and 1. Levels not seen in training have no effect."""
        scored_df = self._with_chance(
            df, score_col, find_hot_keys(df, **_feature_join_keys(self.effects)), id_col
        )
        return with_columns(
            scored_df, **{score_col: f"round({score_col}, {_DECIMAL_PLACES})"}
        )

    def _with_chance(
        self,
        df: DataFrame,
        score_col: str,
        hot_keys: Mapping[str, HotKeys],
        id_col: str,
    ) -> DataFrame:
        join_keys = _feature_join_keys(self.effects)
        joined_df = lookup_surrogate_keys(
            with_columns(df, **join_keys),
            dict(zip(join_keys, self.effects.values())),
            hot_keys,
            id_col,
        )
        terms = [
            f"double({self.base_log_odds})",
            *(f"zeroifnull(_{feature}_effect)" for feature in self.effects),
        ]
        log_odds = (
            f"greatest(least({' + '.join(terms)}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        )
        return project(
            joined_df, *df.columns, **{score_col: f"1 / (1 + exp(-{log_odds}))"}
        )


def _fit_effects(scored_df: DataFrame, label_col: str, feature: str) -> DataFrame:
    join_key = _feature_join_keys([feature])
    aggregated_df = aggregate(
        with_columns(scored_df, **join_key),
        *join_key,
        seen="count(*)",
        expected="avg(_chance)",
        surplus=f"count_if({label_col}) - sum(_chance)",
        noise="sum(_chance * (1 - _chance))",
    )
    level_stats_df = materialize(aggregated_df)
    # Estimate the prior weight from the overdispersion across levels, using the method of moments.
    overdispersion, degrees_of_freedom = aggregate(
        level_stats_df,
        excess="sum(surplus * surplus / noise - 1)",
        repeats="sum(seen - 1)",
    ).first()
    prior_rows = (
        max(degrees_of_freedom / overdispersion - 1, _MIN_PRIOR_ROWS)
        if degrees_of_freedom and overdispersion > 0
        else math.inf
    )
    smoothed_rate = f"(expected + surplus / (seen + double('{prior_rows}')))"
    return project(
        level_stats_df,
        *join_key,
        f"{_log_odds(smoothed_rate)} - {_log_odds('expected')} AS _{feature}_effect",
    )
