"""Count tokens using a tokenizer's vocabulary file."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from factorloom.llm.vocabularies import BYTE_BPE_PATTERN, RankEncoder


@dataclass(frozen=True)
class TokenCounter:
    """A token counter backed by a ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model``.

    The file's content is serialized with each task, so executors need the tokenizer library but not the file.
    """

    kind: str
    content: bytes
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = BYTE_BPE_PATTERN) -> "TokenCounter":
        """Load a local file. ``pattern`` is only needed for rank files, which don't store a pre-tokenization regex."""
        if (extension := Path(path).suffix) not in _LOADERS:
            raise ValueError(f"Expected one of {', '.join(_LOADERS)}, but got {path}")
        return cls(extension, Path(path).read_bytes(), pattern)

    def load(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, without truncation.

        No special tokens are added, and special token strings in the input are encoded as plain text.
        """
        encode = _LOADERS[self.kind](self)
        return lambda text: len(encode(text))


def _load_tiktoken(counter: TokenCounter) -> RankEncoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, counter.content.splitlines())
    }
    return RankEncoder(ranks, counter.pattern)


def _load_tokenizer_json(counter: TokenCounter) -> Callable[[str], list]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(counter.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece_model(counter: TokenCounter) -> Callable[[str], list]:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=counter.content).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece_model,
}
