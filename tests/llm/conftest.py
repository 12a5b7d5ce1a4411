import pytest

from tests.llm.support import table


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that writes one table to the test's input directory and returns the directory path."""

    def write_table(name, schema, records):
        table(spark, schema, records).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_table
