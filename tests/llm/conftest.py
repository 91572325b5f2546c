import pytest
from pyspark.sql import functions as F

from foldbook.llm import jobs
from foldbook.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    extra_cols = {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {**extra_cols, "tags": F.create_map(F.lit("a"), F.lit(1))}
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER)
