import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.plans.prediction import save_final_model
from riskframe.session import session_builder
from tests.helpers import FAST_BOOSTING_SETTINGS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to catch unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = session_builder().master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to a dataset of about 800 applications."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Path to a dataset of about 8,000 applications, with enough defaults to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the small dataset with a hot key, duplicates, empty columns and out-of-range values."""
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def model_dir(
    spark: SparkSession, medium_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to a small saved scorer."""
    folder = str(tmp_path_factory.mktemp("model"))
    save_final_model(spark, medium_tables, folder, FAST_BOOSTING_SETTINGS)
    return folder
