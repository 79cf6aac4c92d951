from __future__ import annotations

import pytest

from tests.llm.support import write_with_edge_case_texts


@pytest.fixture(scope="session")
def corpus_dir(tiny_dir, tmp_path_factory) -> str:
    return write_with_edge_case_texts(tiny_dir, tmp_path_factory.mktemp("corpus"))
