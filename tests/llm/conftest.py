import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from wickline.llm.queries import TOKENIZER_MODEL_FILE


@pytest.fixture(scope="session")
def model_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer models")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


@pytest.fixture(scope="session")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))
