import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staycast.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # The session time zone deliberately differs from both UTC and the site's time zone: results must not depend on it.
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def one_task_dir(data_root, tmp_path_factory) -> str:
    """Extract one task from the largest sample for full-size fits. It has enough positive stays for precise metrics."""
    output_dir = tmp_path_factory.mktemp("readmission")
    source_dir = data_root / "sf0.1"
    for name in ("coded_events.parquet", "concept_catalog.parquet"):
        shutil.copyfile(source_dir / name, output_dir / name)
    cohort = pq.read_table(
        source_dir / "task_cohort.parquet", filters=[("task", "=", "readmission")]
    )
    pq.write_table(cohort, output_dir / "task_cohort.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
