import os
from dataclasses import replace

import pytest

from muster.learning.catalog import CATALOG
from muster.learning.trees import Boosting, Forest
from muster.operators import lookups
from muster.session import build_session
from muster.studies.study import StudyConfig
from tests.awkward_tables import write_edge_case_tables
from tests.support import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session that retries failed tasks, as a cluster would."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs gain nothing from the optimising JIT compiler, but benefit from a large codegen cache.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Force large-table code paths on tiny tables: multiple partitions, shuffle joins and skewed key handling."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(lookups, "HARMLESS_GROUP_ROWS", 8)
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def rule_accuracy(sample_dir):
    """Baseline accuracy of predicting that only female passengers survive, which every model must beat."""
    sql = "SELECT avg(((sex = 'female')::INT = survived)::INT) FROM passengers_train"
    return run_sql(sample_dir, sql)[0][0].as_py()


@pytest.fixture(scope="session")
def light_catalog():
    """A model catalog with fewer trees and higher learning rates, for testing job logic rather than model quality."""

    def reduce_tree_count(learner):
        if isinstance(learner, Boosting):
            return replace(
                learner, trees=learner.trees // 20, rate=min(0.3, 20 * learner.rate)
            )
        return replace(learner, trees=10) if isinstance(learner, Forest) else learner

    return {name: reduce_tree_count(learner) for name, learner in CATALOG.items()}


@pytest.fixture(scope="session")
def protocol(light_catalog):
    return StudyConfig(light_catalog, quick_seeds=(42,), full_seeds=(42, 7))
