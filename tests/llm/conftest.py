import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def docs(spark):
    return samples.with_clashing_columns(samples.documents(spark, samples.corpus()))


@pytest.fixture(scope="session")
def corpus_dir(docs, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
