"""Resolve paths to public tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, filename)
