"""Tests that Python workers read ahead when their output is blocked."""

import time

import pyarrow as pa
import pytest

from marketlens import workers

BATCHES = [pa.record_batch({"number": [number]}) for number in range(10)]


@pytest.fixture(autouse=True)
def impatient(monkeypatch):
    monkeypatch.setattr(workers, "_STALL_SECONDS", 0.01)
    monkeypatch.setattr(workers, "_MAX_BYTES_AHEAD", 3 * BATCHES[0].nbytes)


def test_read_ahead_on_stall_is_bounded_and_preserves_order():
    consumed = []
    results = workers.transform_with_read_ahead(
        iter, (consumed.append(batch) or batch for batch in BATCHES)
    )
    first_batch = next(results)
    time.sleep(1)

    assert len(consumed) == 4
    assert [first_batch, *results] == BATCHES


def test_read_ahead_propagates_errors():
    def yield_then_fail():
        yield BATCHES[0]
        raise OSError("connection lost")

    results = workers.transform_with_read_ahead(iter, yield_then_fail())
    next(results)
    time.sleep(0.2)
    with pytest.raises(OSError, match="connection lost"):
        list(results)
