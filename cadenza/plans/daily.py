"""Day-by-day upkeep of the stored user and cluster tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators import store, users
from cadenza.plans.context import Stages
from cadenza.plans.requests import CLUSTER_INPUTS, cold_start_clusters
from cadenza.session import shared_dir
from cadenza.sources.tables import files_state

DAY_MICROS = 86_400_000_000
USERS_SCHEMA = "user_name string, signup_id long, signed_up_at timestamp, source string, day date"


def utc_day(time: Column) -> Column:
    micros = F.unix_micros(time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def apply_day(day, signups: DataFrame, surveyed: DataFrame, known: DataFrame,
              users_path: str, clusters_path: str) -> None:
    """Apply one day's sign-ups and answered surveys to the stored tables.

    A day sees only what earlier days stored and replaces its own partition,
    so applying it again changes nothing.  ``known`` holds the names taken
    before the first day."""
    spark = signups.sparkSession
    stored = spark.read.schema(USERS_SCHEMA).parquet(users_path).where(F.col("day") < F.lit(day)).select("user_name")
    taken = known.select(F.col("user_id").alias("user_name")).unionByName(stored)
    accepted, _ = users.register_new_users(signups.where(F.col("day") == F.lit(day)), taken)
    (accepted.withColumn("day", F.lit(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(users_path))
    store.store_user_clusters(surveyed.where(F.col("day") == F.lit(day)).drop("day"),
                              clusters_path, str(day))


def state_after_each_day(days: DataFrame, registered: DataFrame, clustered: DataFrame) -> DataFrame:
    """``day, registered, clustered, waiting`` from the first day of every
    registered name and of every listener with a cluster (null: before all
    days).  The running sums go over one row per day."""
    first = clustered.groupBy(F.col("user_id").alias("user_name")).agg(
        F.min(F.coalesce("day", F.lit("0001-01-01").cast("date"))).alias("clustered_on"))
    people = registered.select("user_name", F.col("day").alias("registered_on")).join(
        first, "user_name", "full")
    both = F.col("registered_on").isNotNull() & F.col("clustered_on").isNotNull()
    events = people.select(F.inline(F.array(
        F.struct(F.col("registered_on").alias("day"), F.lit(1).alias("r"), F.lit(0).alias("c"), F.lit(0).alias("done")),
        F.struct(F.col("clustered_on").alias("day"), F.lit(0).alias("r"), F.lit(1).alias("c"), F.lit(0).alias("done")),
        F.struct(F.when(both, F.greatest("registered_on", "clustered_on")).alias("day"),
                 F.lit(0).alias("r"), F.lit(0).alias("c"), F.lit(1).alias("done")))))
    per_day = events.where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("r", "c", "done")])
    so_far = Window.orderBy("day")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("r", "c", "done")}
    return (per_day.join(days.withColumn("_asked", F.lit(True)), "day", "full")
            .select("day", "_asked", total["r"].alias("registered"), total["c"].alias("clustered"),
                    (total["r"] - total["done"]).alias("waiting"))
            .where("_asked").drop("_asked"))


def run_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every day of sign-ups and surveys in turn to the stored tables
    and report the state after each."""
    s = Stages(spark, data_dir)
    # Later runs over the same inputs find these tables again.
    state = files_state(spark, data_dir, (*CLUSTER_INPUTS, "signups"))[0]
    base = os.path.join(shared_dir(spark), f"daily-updates-{state}")
    users_path, clusters_path = os.path.join(base, "users"), os.path.join(base, "user_clusters")
    signups = s.keep(s.table("signups").withColumn("day", utc_day(F.col("signed_up_at"))))
    surveyed = s.keep(cold_start_clusters(s).withColumn(
        "day", utc_day(F.timestamp_micros("version"))))
    known = s.keep(s.plays.select("user_id").distinct())
    days = s.keep(signups.select("day").union(
        s.table("request_messages").select(utc_day(F.col("logged_at")))).distinct())
    spark.createDataFrame([], USERS_SCHEMA).write.mode("ignore").partitionBy("day").parquet(users_path)
    store.store_user_clusters(store.cluster_rows(trained=s.user_clusters), clusters_path,
                              store.TRAINED_BATCH)
    for row in days.orderBy("day").collect():
        apply_day(row["day"], signups, surveyed, known, users_path, clusters_path)
    stored = spark.read.parquet(clusters_path)
    clustered = stored.select("user_id", F.when(~F.col("trained"), F.col("batch").cast("date")).alias("day"))
    return state_after_each_day(
        days, spark.read.schema(USERS_SCHEMA).parquet(users_path), clustered)
