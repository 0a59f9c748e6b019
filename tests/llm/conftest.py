from types import FunctionType

import pytest
from pyspark.cloudpickle import Pickler

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from wickwork.llm.subwords import TokenizerFile


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail if library code is pickled by reference, which would require executors to import it."""
    original_reducer = Pickler.reducer_override

    def reduce_by_value(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, type | FunctionType):
            assert not obj.__module__.startswith(
                "wickwork"
            ), f"{obj} is sent only by name"
        return reduced

    monkeypatch.setattr(Pickler, "reducer_override", reduce_by_value)


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_rows():
    """Return a row per edge-case text, plus a duplicate row, a reused ID and two null-ID rows."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    null_id_rows = [(None, "no id"), (None, "nor here")]
    return [*rows, rows[5], (4, "another text under a used id"), *null_id_rows]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return create_documents_df(spark, odd_rows, clashing=True)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
