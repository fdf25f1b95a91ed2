"""Tests for database selection: the configured JDBC URL, or embedded Derby in local mode."""

import pytest

from tests.support import configured
from velotally.sources.database import JDBC_CONFIG_PREFIX, Database

URL_SETTING = f"{JDBC_CONFIG_PREFIX}url"
SINGLE_PROCESS_MASTERS = ["local", "local[4]", "local[*]", "local[2,3]"]
MULTI_PROCESS_MASTERS = [
    "local-cluster[1,1,1024]",
    "local-cluster[3,2,1024]",
    "spark://a:7077",
    "yarn",
]


@pytest.mark.parametrize("master", SINGLE_PROCESS_MASTERS)
def test_single_process_master_defaults_to_embedded_database(
    spark, monkeypatch, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    assert Database.from_session(spark).url.startswith("jdbc:derby:memory:")


@pytest.mark.parametrize("master", MULTI_PROCESS_MASTERS)
def test_multi_process_master_requires_jdbc_url(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match=f"set {URL_SETTING} "):
        Database.from_session(spark)


@pytest.mark.parametrize("master", SINGLE_PROCESS_MASTERS + MULTI_PROCESS_MASTERS)
def test_uses_configured_url_and_credentials(spark, monkeypatch, master):
    # The URL and user are dummy values.
    url, user = "jdbc:example:races", "jury"
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with configured(spark, {URL_SETTING: url, f"{JDBC_CONFIG_PREFIX}user": user}):
        assert Database.from_session(spark) == Database(url, {"user": user})
