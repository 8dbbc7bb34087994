import pytest

from newsflow.llm import tasks


@pytest.fixture(params=[1, 7, 50])
def short_blocks(request, monkeypatch):
    """Lower ``SLICE_BYTES`` so that short texts are split into blocks like very long ones."""
    monkeypatch.setattr(tasks, "SLICE_BYTES", request.param)
