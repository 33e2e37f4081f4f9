"""Tables that last between runs."""

import pytest

from cadenza.plans import requests
from cadenza.plans.context import Stages


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "id long, v string")


def held(table, version=None):
    return sorted(tuple(r) for r in table.read(version).collect())


def test_clusters_of_surveys_are_looked_up_not_computed(spark, sf0001, monkeypatch):
    requests.recommend_cold_start(spark, sf0001)
    requests.store_user_clusters(spark, sf0001)
    monkeypatch.setattr(requests, "cold_start_clusters", None)
    monkeypatch.setattr(Stages, "user_clusters", None)
    assert requests.lookup_user_cluster(spark, sf0001).where("cluster_id is not null").count() > 0
