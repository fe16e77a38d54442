"""Check that training releases its working memory, using synthetic texts of random numbers."""

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import MagicMock, patch

import numpy as np
import pyarrow as pa

from courtcast.llm import toxicity


def get_resident_memory_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def make_training_sample(n_texts: int) -> pa.Table:
    rng = np.random.default_rng(0)
    texts = [
        " ".join(map(str, rng.integers(50_000, size=999).tolist()))
        for _ in range(n_texts)
    ]
    return pa.table({"text": texts, "is_toxic": np.arange(n_texts) % 9 == 0})


def mb_kept_after_training() -> float:
    def train_and_measure_rss(n_texts: int) -> float:
        mock_column = MagicMock()
        mocks = {
            "_sample": lambda *_: make_training_sample(n_texts),
            "named": mock_column,
            "text_of": mock_column,
        }
        with patch.multiple(toxicity, **mocks):
            toxicity.train_toxicity_model(
                MagicMock(), MagicMock(), toxicity.ToxicitySettings(steps=3)
            )
        return get_resident_memory_mb()

    baseline_mb = train_and_measure_rss(2)
    return train_and_measure_rss(3000) - baseline_mb


def test_training_releases_working_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(mb_kept_after_training).result() < 15
