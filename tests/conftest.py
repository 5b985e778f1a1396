import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallywick.kmeans import packed
from tallywick.operators import plain_silhouette, rating_summaries, ratings
from tallywick.plans import joins, ranking, side_tables
from tallywick.sources import line_ids
from tests import awkward_tables

# Reduce compilation and planning overhead, which dominates the suite's thousands of tiny jobs.
_FAST_TEST_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 5000,
    "spark.shuffle.sort.bypassMergeThreshold": 1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=_FAST_TEST_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _DataDirs(dict):
    def __missing__(self, name: str):
        pytest.skip(f"set TEST_DATA_DIR to run tests on the {name} tables")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the generated, edge-case and empty datasets, keyed by name."""
    dirs = _DataDirs(
        awkward=awkward_tables.write(tmp_path_factory.mktemp("awkward")),
        empty=awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False),
    )
    if "TEST_DATA_DIR" in os.environ:
        scale_factor = os.environ.get("TEST_TABLES", "sf0.001")
        dirs["generated"] = str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
    return dirs


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower all size thresholds so that small tables exercise the large-data code paths."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr(side_tables, "MAX_SHIPPED_ROWS", 3)
    monkeypatch.setattr(ranking, "MAX_ROWS_IN_ONE_TASK", 3)
    monkeypatch.setattr(ranking, "PARTITIONS_PER_MERGE", 2)
    monkeypatch.setattr(ratings, "LEADING_USERS", 3)
    monkeypatch.setattr(rating_summaries, "BEST_SELLER_REVIEWS", 4)
    monkeypatch.setattr(line_ids, "COPIES_PER_RUN", 2)
    monkeypatch.setattr(packed, "MAX_COLLECTED_VALUES", 0)
    monkeypatch.setattr(plain_silhouette, "MAX_SHIPPED_POINTS", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.optimizer.windowGroupLimitThreshold", 2)
