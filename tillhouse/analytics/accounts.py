"""Identity resolution for customers with multiple accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.text import hash_card_number, nullify_tokens, clean_optional_id
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import salted_join
from tillhouse.operators.projection import aggregate, with_columns, project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime import materialize

# The address that exports use when the device is unknown.
PLACEHOLDER_DEVICE = "00:00:00:00:00:00"


def linked_accounts(profiles_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared cards or devices.

    Each account is linked only to the minimum `user_id` for each of its cards and devices, so a card shared by n
    accounts produces n edges rather than n squared. Card numbers are hashed as they are read.
    """
    device_expr = nullify_tokens(
        f"lower({clean_optional_id('device_address')})", PLACEHOLDER_DEVICE
    )
    devices_df = project(
        profiles_df,
        user_id=clean_optional_id("user_id"),
        mark=f"'device:' || {device_expr}",
    )
    card_hashes_df = project(
        cards_df,
        user_id=clean_optional_id("user_id"),
        mark=hash_card_number(clean_optional_id("credit_card_number")),
    )
    identifiers_df = materialize(devices_df.union(card_hashes_df)).filter(
        "user_id IS NOT NULL"
    )

    linkable_df = identifiers_df.filter("mark IS NOT NULL")
    user_bounds_df = aggregate(
        linkable_df, "mark", first_holder="min(user_id)", last_holder="max(user_id)"
    )
    shared_df = user_bounds_df.filter("first_holder != last_holder")
    hot_identifiers = find_hot_keys(linkable_df, "mark")["mark"]
    edges_df = salted_join(
        linkable_df.distinct(), shared_df, "mark", "inner", hot_identifiers, "user_id"
    )
    members_df = find_component_roots(edges_df, "user_id", "first_holder").toDF(
        "user_id", "group_id"
    )

    group_sizes_df = aggregate(members_df, "group_id", group_size="count(*) + 1")
    hot_groups = find_hot_keys(members_df, "group_id")["group_id"]
    non_roots_df = salted_join(
        members_df, group_sizes_df, "group_id", "inner", hot_groups, "user_id"
    )
    linked_df = non_roots_df.unionByName(
        with_columns(group_sizes_df, user_id="group_id")
    )
    accounts_df = (
        project(identifiers_df, "user_id").distinct().join(linked_df, "user_id", "left")
    )
    return project(
        accounts_df,
        "user_id",
        group_id="coalesce(group_id, user_id)",
        group_size="coalesce(group_size, 1)",
    )
