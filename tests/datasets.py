"""Where the test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
