"""Token ids are put together into texts by Arrow, without a step per token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tillscope.llm.merges import _joined

TOKENS = pa.array([b"a", b"bc", None, b"\xff"], pa.binary())


def test_tokens_are_joined_per_text():
    ids = pa.array([0, 1, 1, 3], pa.int32())
    assert _joined(TOKENS, ids, np.array([0, 0, 2, 4])).to_pylist() == [b"", b"abc", b"bc\xff"]
    assert _joined(TOKENS, ids[:0], np.array([0, 0])).to_pylist() == [b""]


def test_an_id_without_a_token_is_an_error():
    with pytest.raises(KeyError):
        _joined(TOKENS, pa.array([0, 2], pa.int32()), np.array([0, 2]))
