"""Tokenizers that expose the byte sequence of each token.

A vocabulary holds its file's contents and is serialized with each task, so executors need the tokenizer library
but not the file. Each task parses it once.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any, Protocol

import pyarrow as pa

# Pre-tokenization regex used by GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# tiktoken's regex engine overflows on very long runs of whitespace or non-whitespace. Text with a run this long is
# pre-split with the same pattern, which produces the same tokens.
_MAX_RUN_LENGTH = 25_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)


def resolve_vocabulary_path(name: str, directory: str | Path | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not directory or not Path(directory, name).is_file():
        raise FileNotFoundError(
            f"Set {_TOKENIZER_DIR_ENV_VAR} to a folder that holds the vocabulary file {name}"
        )
    return Path(directory, name)


class Vocabulary(Protocol):
    @property
    def token_bytes(self) -> pa.BinaryArray:
        """The byte sequence of each token, indexed by token ID."""

    @property
    def divisible(self) -> bool:
        """Whether encoding the chunks produced by ``long_texts`` gives the same tokens as encoding the full text."""

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs. Special tokens are not added, and any in the input are treated as text."""


class RankEncoder:
    """BPE encoder that pre-tokenizes with ``pattern``, then repeatedly merges each piece's lowest-ranked pair."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = BYTE_BPE_PATTERN):
        self._ranks = ranks
        self._pattern = pattern
        self._encodings = {}

    def __call__(self, text: str) -> list[int]:
        if len(text) < _MAX_RUN_LENGTH or not _LONG_RUN_PATTERN.search(text):
            return self._encoding(self._pattern).encode_ordinary(text)
        import regex

        encode_piece = self._encoding("(?s).+").encode_ordinary
        return [
            token
            for piece in regex.finditer(self._pattern, text)
            for token in encode_piece(piece[0])
        ]

    def _encoding(self, pattern: str) -> Any:
        from tiktoken import Encoding

        if pattern not in self._encodings:
            self._encodings[pattern] = Encoding(
                "own", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE vocabulary whose token IDs are its merge ranks.

    ``prefix`` is prepended to every text. NULL is treated as an empty string.
    """

    token_bytes: pa.BinaryArray
    prefix: str = ""

    @classmethod
    def read(cls, path: str | Path, prefix: str = "") -> "ByteLevelBpe":
        """Load a tokenizer ``.json`` file. Raise ValueError if merge ranks alone cannot reproduce its encoding."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                f"Expected a byte-level tokenizer that leaves texts as they are, but got {path}"
            )
        merged_ids = [
            model["vocab"]["".join(parts).replace(" ", "")] for parts in model["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)) or not all(
            token["special"] for token in config["added_tokens"]
        ):
            raise ValueError(
                f"Expected ids in the order of the merges and no added words, but got {path}"
            )

        # Invert the byte-to-Unicode mapping: visible Latin-1 bytes map to themselves, the rest in order from U+0100.
        escaped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_map = dict(enumerate(escaped_bytes, 0x100))
        special_ids = {token["id"] for token in config["added_tokens"]}
        token_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for entry, token_id in model["vocab"].items():
            token_bytes[token_id] = (
                b""
                if token_id in special_ids
                else entry.translate(byte_map).encode("latin-1")
            )
        return cls(pa.array(token_bytes, pa.binary()), prefix)

    @property
    def divisible(self) -> bool:
        return self.prefix == " "

    def ids(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            self._encode(self.prefix + (text or "")) for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    @cached_property
    def _encode(self) -> RankEncoder:
        return RankEncoder(
            {
                token: rank
                for rank, token in enumerate(self.token_bytes.to_pylist())
                if token
            }
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.token_bytes, self.prefix)
