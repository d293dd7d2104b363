"""Byte-level BPE encoding from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Where a byte-level BPE may not merge: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The 50k byte-level tokenizer in the folder that $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such files: itself if visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Gives the same ids as the file's own tokenizer, several times faster.

    Token ids must follow the order of merges.  A run of white space too long for the fast encoder's
    pattern sends its text to the file's own tokenizer.
    """

    def __init__(self, file: bytes):
        self.file = file.decode()
        spec = json.loads(self.file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(map(letters.__getitem__, token))
                       for token, i in spec["model"]["vocab"].items() if token not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][merge.replace(" ", "")] for merge in merges]
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"] or ids != sorted(ids):
            raise ValueError("only plain byte-level tokenizers with ids in the order of merges are supported")
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens=special,
                                      mergeable_ranks={token: i for i, token in self.tokens.items()})
        self.own: Tokenizer | None = None

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of ``text``; with ``special``, special tokens written out in it get their own ids."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            if self.own is None:
                self.own = Tokenizer.from_str(self.file)
            self.own.encode_special_tokens = not special
            return np.array(self.own.encode(text, add_special_tokens=False).ids, np.uint32)
