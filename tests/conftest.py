import os
from collections.abc import Callable, Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from tabwright.limits import Limit
from tabwright.models.catalog import RECIPES
from tabwright.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def fewer_trees() -> Iterator[None]:
    """Shrink the tree ensembles for modules that fit dozens of models; full-size boosting takes 600 passes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            RECIPES,
            "gradient_boosting",
            replace(RECIPES["gradient_boosting"], n_trees=8, depth=4, step=0.5),
        )
        for model_name in ("random_forest", "extra_trees"):
            patch.setitem(
                RECIPES, model_name, replace(RECIPES[model_name], n_trees=20, depth=6)
            )
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Limit | str, object], None]]:
    """Override limits or Spark settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: Limit | str, value: object) -> None:
        overridden_keys.append(key.setting if isinstance(key, Limit) else key)
        spark.conf.set(overridden_keys[-1], str(value))

    yield set_conf
    for conf_key in overridden_keys:
        spark.conf.unset(conf_key)


@pytest.fixture
def many_slices(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing, so that small inputs still exercise partition boundaries."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
