"""Sign-up registration: insert a user name only if it is free."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_new_users(signups: DataFrame, existing_ids: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Accept, for every free name, its earliest sign-up (ties to the lower
    id); reject every other sign-up with ``name_taken``.  Names compare
    exactly.  ``existing_ids`` is a one-column table of taken names."""
    taken = existing_ids.select(F.col(existing_ids.columns[0]).alias("user_name")).distinct()
    free = signups.join(taken, "user_name", "left_anti")
    # min_by aggregates partially, so a name signed up many times ships one
    # row per task before the shuffle.
    first = F.min_by(F.struct("signup_id", "signed_up_at", "source"),
                     F.struct("signed_up_at", "signup_id"))
    accepted = free.groupBy("user_name").agg(first.alias("s")).select(
        "user_name", "s.signup_id", "s.signed_up_at", "s.source")
    rejected = signups.join(accepted.select("signup_id"), "signup_id", "left_anti").select(
        "signup_id", "user_name", "signed_up_at", "source",
        F.lit("name_taken").alias("reason"))
    return accepted, rejected
