"""Reader account lookups and updates. Ids are matched exactly, and an id may have several rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.ids import (
    happened_after,
    is_blank,
    nulls_last,
    event_order_key,
)
from shelfrank.operators.merge import (
    append_rows,
    delete_rows,
    matching_rows,
    update_rows,
)
from shelfrank.operators.ranking import PAGE_SIZE, top_k_per_key
from shelfrank.operators.skew import spread_join

ADMIN = "admin"
ACCOUNT_ACTIONS = ("register", "edit_profile", "edit_location", "delete_reader")

# Default profile values for new accounts.
ACCOUNT_DEFAULTS = {"location": "China", "age": 20}

# The actions that can set each field of a profile.
EDIT_ACTIONS_BY_FIELD = {
    "location": ["edit_profile", "edit_location"],
    "age": ["edit_profile"],
}


def get_account_rows(
    requests: DataFrame, readers: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` rows for each request's ``user_id``, ranked by location and age in ``position``."""
    requested_accounts = matching_rows(
        readers, requests.select("user_id").distinct(), ["user_id"]
    )
    ranked_accounts = top_k_per_key(
        requested_accounts,
        ["user_id"],
        nulls_last("location", "age"),
        limit,
        "position",
    )
    joined = spread_join(
        requests.select("request_id", "user_id"), ranked_accounts, "user_id"
    )
    return joined.select("request_id", "position", *readers.columns)


def get_profiles(requests: DataFrame, readers: DataFrame) -> DataFrame:
    """Return exactly one full account row for each request by a registered reader."""
    return get_account_rows(requests, readers, 1).drop("position")


def find_readers(
    requests: DataFrame, readers: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the account rows whose id exactly matches the request's ``keyword``, for the admin lookup."""
    lookups = requests.filter(~is_blank("keyword")).select(
        "request_id", F.col("keyword").alias("user_id")
    )
    return get_account_rows(lookups, readers, limit)


def check_logins(requests: DataFrame, readers: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each login: ``admin``, ``known`` or ``unknown``. There are no passwords."""
    registered = (
        readers.select("user_id").distinct().withColumn("registered", F.lit(True))
    )
    outcome = (
        F.when(F.col("user_id") == ADMIN, "admin")
        .when(F.col("registered"), "known")
        .otherwise("unknown")
    )
    joined = spread_join(
        requests.select("request_id", "user_id"), registered, "user_id", "left"
    )
    return joined.select("request_id", "user_id", outcome.alias("outcome"))


def filter_account_actions(actions: DataFrame, *action_types: str) -> DataFrame:
    """Return the actions of the given types that have a non-null ``user_id``."""
    return actions.filter(
        F.col("action").isin(*action_types) & F.col("user_id").isNotNull()
    )


def build_new_accounts(actions: DataFrame) -> DataFrame:
    """Build one account row per distinct sign-up, with its event order key in ``added_at``."""
    signups = filter_account_actions(actions, "register").select(
        "user_id", event_order_key("event_id").alias("added_at")
    )
    return signups.distinct().withColumns(
        {name: F.lit(value) for name, value in ACCOUNT_DEFAULTS.items()}
    )


def register_readers(readers: DataFrame, actions: DataFrame) -> DataFrame:
    """Append every sign-up, even if the id already exists."""
    return append_rows(readers, build_new_accounts(actions))


def get_latest_account_changes(actions: DataFrame) -> DataFrame:
    """Return each account's ``deleted_at`` and the latest non-null edit of each field, as ``last_<field>``.

    Each column is a maximum by event time, so partial results for a feed can be merged by taking the maximum again.
    """

    def get_latest_edit(field: str) -> Column:
        sets_field = (
            F.col("action").isin(EDIT_ACTIONS_BY_FIELD[field])
            & F.col(field).isNotNull()
        )
        edit = F.struct(
            event_order_key("event_id").alias("at"), F.col(field).alias("value")
        )
        return F.max(F.when(sets_field, edit)).alias(f"last_{field}")

    deleted_at = F.max(
        F.when(F.col("action") == "delete_reader", event_order_key("event_id"))
    )
    changes = filter_account_actions(
        actions, "edit_profile", "edit_location", "delete_reader"
    )
    return changes.groupBy("user_id").agg(
        deleted_at.alias("deleted_at"), *map(get_latest_edit, EDIT_ACTIONS_BY_FIELD)
    )


def update_readers(readers: DataFrame, actions: DataFrame) -> DataFrame:
    """Update every row of an edited account with the latest non-null value submitted for each field."""
    edits = get_latest_account_changes(
        filter_account_actions(actions, "edit_profile", "edit_location")
    )
    values = [
        F.col(f"last_{field}.value").alias(field) for field in EDIT_ACTIONS_BY_FIELD
    ]
    return update_rows(readers, edits.select("user_id", *values), ["user_id"])


def delete_readers(readers: DataFrame, actions: DataFrame) -> DataFrame:
    """Remove all rows of every deleted id. Deletes do not cascade to ratings, recommendations or carts."""
    deleted_ids = (
        filter_account_actions(actions, "delete_reader").select("user_id").distinct()
    )
    return delete_rows(readers, deleted_ids, ["user_id"])


def surviving_accounts(readers: DataFrame, last_changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_latest_account_changes` to the rows that existed when each change happened.

    A row's ``added_at`` is when it was registered; null sorts before every change.
    """
    added_at = F.col("added_at")
    joined = spread_join(readers, last_changes, "user_id", "left")
    active_accounts = joined.filter(~happened_after(F.col("deleted_at"), added_at))
    for field in EDIT_ACTIONS_BY_FIELD:
        edit = F.col(f"last_{field}")
        edit_applies = happened_after(edit["at"], added_at)
        active_accounts = active_accounts.withColumn(
            field, F.when(edit_applies, edit["value"]).otherwise(F.col(field))
        )
    return active_accounts.select(readers.columns)


def replay_account_actions(readers: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the accounts after applying sign-ups, edits and deletions in event order."""
    all_accounts = readers.unionByName(
        build_new_accounts(actions), allowMissingColumns=True
    )
    return surviving_accounts(all_accounts, get_latest_account_changes(actions)).select(
        readers.columns
    )
