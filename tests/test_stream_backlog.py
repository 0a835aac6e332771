"""Streams that take longer than one micro-batch may."""

import pytest

from meterline.streaming.ingest import StreamTimeout, drain


class Backlog:
    """Stands in for a stream that is asked several times before it has ended."""

    def __init__(self, *batches):
        self.batches, self.stopped = list(batches), False

    def start(self):
        return self

    def awaitTermination(self, timeout):
        if self.batches:
            self.lastProgress = self.batches.pop(0)
            return False
        return True

    def exception(self):
        return None

    def stop(self):
        self.stopped = True


def test_a_stream_may_take_long_while_its_micro_batches_end():
    assert not drain(Backlog({"batchId": 0}, {"batchId": 4}, {"batchId": 7})).stopped
    stuck = Backlog({"batchId": 3}, {"batchId": 3})
    with pytest.raises(StreamTimeout):
        drain(stuck)
    assert stuck.stopped
