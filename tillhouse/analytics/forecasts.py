"""Score new orders with models trained on earlier ones. To prevent leakage, training uses only pre-cutoff orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.analytics.rates import RateModel
from tillhouse.functions.literals import Sql, literal
from tillhouse.operators.joins import lookup_surrogate_keys
from tillhouse.operators.projection import project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime import materialize


def _score_after_cutoff(
    orders_df: DataFrame,
    cutoff: datetime,
    label_col: str,
    score_col: str,
    **features: Sql,
) -> DataFrame:
    is_before_cutoff = f"transaction_date < {literal(cutoff)}"
    features_df = materialize(
        project(orders_df, "order_id", label_col, is_past=is_before_cutoff, **features)
    )
    model = RateModel.fit(
        features_df.filter("is_past"), label_col, list(features), "order_id"
    )
    return project(
        model.score(features_df.filter("NOT is_past"), score_col, "order_id"),
        "order_id",
        label_col,
        score_col,
    )


def delay_risk(orders_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of late arrival for each core order on or after `cutoff`."""
    return _score_after_cutoff(
        orders_df,
        cutoff,
        "is_delayed",
        "delay_risk",
        promised_days="datediff(date(estimated_arrival), date(transaction_date))",
        merchant="merchant_id",
        month="month(transaction_date)",
        weekday="weekday(transaction_date)",
    )


def campaign_uptake(
    orders_df: DataFrame, campaigns_df: DataFrame, users_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability that the discount is redeemed for each campaign order on or after `cutoff`."""
    required_columns = (
        "order_id",
        "user_id",
        "campaign_id",
        "transaction_date",
        "availed",
    )
    campaign_orders_df = materialize(
        project(orders_df.filter("campaign_id IS NOT NULL"), *required_columns)
    )
    lookups = {
        "campaign_id": project(campaigns_df, "campaign_id", "discount"),
        "user_id": project(users_df, "user_id", "user_type"),
    }
    return _score_after_cutoff(
        lookup_surrogate_keys(
            campaign_orders_df,
            lookups,
            find_hot_keys(campaign_orders_df, *lookups),
            "order_id",
        ),
        cutoff,
        "availed",
        "uptake_chance",
        discount="discount",
        user_type="user_type",
        month="month(transaction_date)",
    )
