"""Memory of Python workers after a task."""

import pyarrow as pa

from cellcast.llm.workers import returning_memory


def test_memory_is_returned_when_a_task_ends(monkeypatch):
    events = []

    class Pool:
        def release_unused(self):
            events.append("returned")

    @returning_memory
    def run(batches):
        for batch in batches:
            yield batch
        events.append("done")

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert list(run(iter([1, 2]))) == [1, 2] and events == ["done", "returned"]
    stopped = run(iter([1, 2]))
    next(stopped)
    stopped.close()  # Spark needs no more rows
    assert events == ["done", "returned", "returned"]
