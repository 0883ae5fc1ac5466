"""Long texts are hashed in stretches; where they are cut must not matter."""

from __future__ import annotations

import numpy as np

from touchpay.llm import language


def test_cuts_do_not_change_scores(monkeypatch):
    rng = np.random.default_rng(1)
    weights = np.vstack([rng.standard_normal((1 << language.BITS, 3)), np.zeros(3)]).astype(np.float32)
    model = language.LanguageModel(["a", "b", "c"], weights, np.log([0.2, 0.3, 0.5]))
    texts = ["", "a", "ab", "Hello World", "five5", "one more text " * 20, ""]
    whole = language.score_languages(model, texts)
    for size in (1, 5, 64):
        monkeypatch.setattr(language, "CHUNK", size)
        best, sure = language.score_languages(model, texts)
        assert (best == whole[0]).all()
        assert np.allclose(sure, whole[1])
