"""Locate and read pretrained tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary(path: str | Path) -> bytes:
    """Read a tokenizer file for broadcasting. A bare file name is resolved against ``TOKENIZER_DIR``."""
    if not os.path.dirname(path):
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), path)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    return Path(path).read_bytes()
