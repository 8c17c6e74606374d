import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
