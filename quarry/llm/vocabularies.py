"""Token ids of whole texts by two public kinds of tokenizer files."""

from __future__ import annotations

import functools
import os

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from quarry.llm.pretokens import pieces

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches a piece whole.
WHOLE = r"(?s:.+)"
#: Characters up to which a text is sure to be split by the pattern: it fails on about a million white ones in a row.
SPLIT = 400_000
#: What sentence-piece vocabularies write for a space.
SPACE = "▁"


@functools.cache
def _byte_of() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes, and those bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer file whose ids rank its merges; special tokens inside texts are plain text."""

    def __init__(self, path: str):
        file = Tokenizer.from_file(path)
        special, of = file.get_added_tokens_decoder(), _byte_of()
        names = map(file.id_to_token, range(file.get_vocab_size()))
        #: The bytes of every id; special tokens have none.
        self.spellings = [b"" if i in special or n is None else bytes(of[c] for c in n) for i, n in enumerate(names)]
        ranks = {s: i for i, s in enumerate(self.spellings) if s}
        self.by_text, self.by_piece = (tiktoken.Encoding(p, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (PATTERN, WHOLE))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return [self.by_text.encode_ordinary(t) if len(t) <= SPLIT else self._encode_pieces(t) for t in texts]

    def _encode_pieces(self, text: str) -> list[int]:
        return [i for p in pieces(text) for i in self.by_piece.encode_ordinary(p)]


class PieceTokens:
    """A sentence-piece model that puts a space before every text."""

    def __init__(self, path: str):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        #: The bytes of every id; control tokens have none.
        self.spellings = [
            b"" if m.is_control(i) or m.is_unknown(i)
            else bytes([int(m.id_to_piece(i)[1:-1], 16)]) if m.is_byte(i)
            else m.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(m.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text after a space."""
        return self.model.encode(texts, num_threads=1)


_loaded: dict[tuple[type, str], object] = {}


def loaded(kind: type, tokenizer_dir: str | None, name: str):
    """This Python worker's tokenizer for a file of ``tokenizer_dir`` (default: ``TOKENIZER_DIR``), kept from task to task."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]
