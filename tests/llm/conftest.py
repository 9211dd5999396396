"""Verify in every test that executors do not need this library installed."""

import pickle
from types import FunctionType

import pytest
from pyspark import SparkContext, cloudpickle


@pytest.fixture(scope="package", autouse=True)
def tasks_carry_their_code():
    original_reduce = cloudpickle.Pickler.reducer_override
    original_broadcast = SparkContext.broadcast

    def checked_reduce(pickler, value):
        reduce_result = original_reduce(pickler, value)
        if reduce_result is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not value.__module__.startswith("logweir"), value
        return reduce_result

    def checked_broadcast(sc, value):
        assert b"logweir" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", checked_reduce)
        patch.setattr(SparkContext, "broadcast", checked_broadcast)
        yield
