"""Token ids and counts from tokenizer files."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Without white space next to white space, the look-ahead, which is slow, changes nothing.
_SPLIT_SINGLE_SPACED = _SPLIT.replace(r"|\s+(?!\S)", "")
_SPACE_PAIRS = ("  ", "\n\n", " \n", "\n ")
_OTHER_SPACES = "\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR setting)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others for letters from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Token ids of a byte-level BPE ``.json`` file.

    tiktoken encodes with the file's vocabulary, three times as fast as
    tokenizers and with equal ids. Texts that hold one of the file's special
    strings go to tokenizers, which turns those into single tokens.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in self.library.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.encode, self.encode_single_spaced = (
            tiktoken.Encoding("file", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for split in (_SPLIT, _SPLIT_SINGLE_SPACED))

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned little-endian 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if any(s in text for s in _SPACE_PAIRS) or any(s in text for s in _OTHER_SPACES):
            return np.array(self.encode(text), dtype="<u4")
        return np.array(self.encode_single_spaced(text), dtype="<u4")


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """The worker's tokenizer for ``path``, loaded once."""
    return ByteTokens(path)


@lru_cache(maxsize=2)
def piece_processor(path: str):
    """The worker's sentencepiece model for ``path``, loaded once."""
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)
