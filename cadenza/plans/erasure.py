"""Erasing everything that is stored about users who ask for it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog, users
from cadenza.plans.context import Stages
from cadenza.plans.payloads import serving_documents
from cadenza.plans.requests import store_user_clusters
from cadenza.sources.documents import USER_ARTIST
from cadenza.sources.stored import StoredTable

#: The column that names the user in each stored table.
USER_COLUMNS = {"users": "user_name", "plays": "user_id", "clusters": "user_id", "libraries": "doc_key"}


def store_user_tables(s: Stages, root: str) -> dict[str, StoredTable]:
    """Write all tables that hold users afresh under ``root``."""
    accepted, _ = users.register_new_users(s.table("signups"), s.plays.select("user_id"))
    names = s.plays.select(F.col("user_id").alias("user_name")).distinct().unionByName(accepted.select("user_name"))
    tables = {name: StoredTable(s.spark, os.path.join(root, name)) for name in USER_COLUMNS}
    tables["users"].put(names)
    tables["plays"].put(catalog.merge_clicks(s.plays, s.table("track_clicks"), s.songs))
    tables["clusters"].put(store_user_clusters(s.spark, s.data_dir))
    tables["libraries"].put(serving_documents(s).where(F.col("collection") == USER_ARTIST))
    return tables


def erase_users(tables: dict[str, StoredTable], gone: DataFrame) -> list[tuple[str, int, int]]:
    """``(table, erased, kept)`` after removing the users in the one-column
    table ``gone`` from every table and its earlier versions."""
    report = []
    for name, table in tables.items():
        before = table.read().count()
        table.erase(gone, USER_COLUMNS[name])
        kept = table.read().count()
        report.append((name, before - kept, kept))
    return report


def erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all tables with users, then erase those who asked for it.

    Messages to an unknown topic and sign-ups without a source stand in for
    such requests."""
    s = Stages(spark, data_dir)
    gone = s.keep(s.routed.where(F.col("reject_reason") == "unknown_topic").select(F.col("user_id").alias("name")).union(
        s.table("signups").where(F.col("source").isNull()).select("user_name")).where(F.col("name").isNotNull()).distinct())
    report = erase_users(store_user_tables(s, s.scratch("user-tables")), gone)
    return spark.createDataFrame(report, "stored_table string, erased long, kept long")
