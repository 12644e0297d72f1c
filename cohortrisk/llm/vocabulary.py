"""Readers for public byte-level tokenizer files."""

import base64
import hashlib
import json
import os
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark import Broadcast
from pyspark.sql import SparkSession

from cohortrisk.errors import InputError, SettingsError

BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"

# Tokenizer files map visible bytes to themselves and all others to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()}


def _read(path: str | None, default_name: str) -> str:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                "Give the path of a tokenizer file, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_text(encoding="utf-8")


def token_bytes(token: str) -> bytes:
    """Decode a token from a tokenizer file into its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces of a rank file, by default ``MULTILINGUAL_FILE`` in ``$TOKENIZER_DIR``."""
    return [
        base64.b64decode(piece) for piece in _read(path, MULTILINGUAL_FILE).split()[::2]
    ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise InputError(
            "Only byte-level BPE without normalisation or affixes is supported"
        )


@dataclass(frozen=True)
class TokenizerFile:
    """The JSON file of a byte-level BPE tokenizer, broadcast so executors need no local copy."""

    sha256: str
    n_ids: int
    content: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Read a local file, by default ``BPE_FILE`` in ``$TOKENIZER_DIR``."""
        content = _read(path, BPE_FILE)
        config = json.loads(content)
        _require_plain_byte_bpe(config)
        added_ids = [token["id"] for token in config["added_tokens"]]
        n_ids = 1 + max([*config["model"]["vocab"].values(), *added_ids])
        digest = hashlib.sha256(content.encode()).hexdigest()
        return cls(digest, n_ids, spark.sparkContext.broadcast(content))
