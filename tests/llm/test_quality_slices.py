"""Long texts score as if they were read in one piece."""

import numpy as np
import pytest

from visalens.llm import quality


def test_slices_do_not_change_a_score(monkeypatch):
    """Made-up texts of all lengths around the ends of slices of 64 bytes."""
    draw, model = np.random.default_rng(3), quality.ByteNetwork.start(5)
    texts = ["".join(map(chr, draw.integers(97, 123, n))) for n in range(1, 260)]
    whole = model.score(texts)
    monkeypatch.setattr(quality, "SLICE", 64)
    assert model.score(texts) == pytest.approx(whole, rel=1e-5)
