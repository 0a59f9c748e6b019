"""Pretrained tokenizers: SentencePiece BPE (``.model``) and ``tokenizers`` files (``.json``).

Texts are encoded with each library's defaults, but without adding special tokens such as BOS and
EOS, and without truncation or padding.
"""

import os
from dataclasses import dataclass, field
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import sentencepiece
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


class Anchor(NamedTuple):
    """A text span after which two encodings can be spliced, provided both contain it."""

    start: int
    end: int
    last_id: int
    tokens_through: int


class PieceEncoder:
    """SentencePiece encoder that applies byte-pair encoding to the whole text.

    A token sequence is the encoding of its text if and only if each pair of adjacent tokens is the
    encoding of that pair's text (Berglund and van der Merwe, "Formalizing BPE tokenization",
    2023). Splicing two encodings at a shared token creates no new pair, so every token is
    an anchor.
    """

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._processor.vocab_size()

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def anchors(self, text: str) -> tuple[int, list[Anchor]]:
        """Return the token count and anchors of a text."""
        encoded = self._processor.encode_as_offset_mapping(text)
        tokens = enumerate(zip(encoded["offsets"], encoded["ids"]), 1)
        return len(encoded["ids"]), [
            Anchor(*span, token, count) for count, (span, token) in tokens
        ]


class WordEncoder:
    """Encoder that pre-tokenizes text into words from left to right, so every word is an anchor."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def anchors(self, text: str) -> tuple[int, list[Anchor]]:
        """Return the token count and anchors of a text."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        ids = encoded.ids
        offsets = encoded.offsets
        anchors = []
        count = 0
        for _, tokens in groupby(encoded.word_ids):
            first, count = count, count + len(list(tokens))
            anchors.append(
                Anchor(offsets[first][0], offsets[count - 1][1], ids[count - 1], count)
            )
        return len(ids), anchors


Encoder = PieceEncoder | WordEncoder
_ENCODERS = {".model": PieceEncoder, ".json": WordEncoder}


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialised with each task so executors do not need the file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str, base_dir: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file. Relative paths use ``base_dir``, or else ``$TOKENIZER_DIR``."""
        file = Path(base_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{file.name} is neither a .model nor a .json tokenizer")
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Encoder:
        return _ENCODERS[self.suffix](self.content)
