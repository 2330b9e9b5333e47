import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import append_parquet_file, make_synthetic_reviews, shared_tables_dir
from tonescale.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_data():
    return shared_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build_tables().items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def planted_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    append_parquet_file(data_dir, "prepared_reviews", make_synthetic_reviews())
    return str(data_dir)


@pytest.fixture(scope="session")
def planted(spark, planted_data):
    return read_table(spark, planted_data, "prepared_reviews")
