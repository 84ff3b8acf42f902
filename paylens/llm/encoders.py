"""Token ids of public byte-pair vocabularies, several times faster than their reference library.

A vocabulary file of the ``tokenizers`` library is read once per task. Texts made of common
Latin characters are split and merged by ``tiktoken`` over the same vocabulary, which gives
the same ids; any other text goes to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import re

import numpy as np

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
# Characters outside this set (and the start of special tokens) are left to the library.
UNCHECKED = re.compile("[^\t\n\r\x20-\x7e¡-±´-¸º»¿-įı-ňŊ-ž–—‘-”…]|<\\|")
END_OF_WORD = "\x01"


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Ids of a byte-level BPE vocabulary, with or without end-of-word marks."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        self.library = Tokenizer.from_str(text)
        self.words = bool(spec["model"].get("end_of_word_suffix"))
        suffix, symbols = spec["model"].get("end_of_word_suffix") or "", _byte_of_symbol()
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        ranks: dict[bytes, int] = {}
        for token, number in spec["model"]["vocab"].items():
            if number in special:
                continue
            ends = self.words and token.endswith(suffix) and token != suffix
            body = token[: -len(suffix)] if ends else token
            ranks[bytes(symbols[c] for c in body) + (END_OF_WORD.encode() if ends else b"")] = number
        self.fast = tiktoken.Encoding("plain", pat_str=f"[^{END_OF_WORD}]+{END_OF_WORD}" if self.words else GPT_SPLIT,
                                      mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max([*ranks.values(), *special]) + 1, dtype=np.int64)
        for token, number in ranks.items():
            self.sizes[number] = len(token)
        for number, token in special.items():
            self.sizes[number] = len(token.encode())

    def ids(self, text: str) -> np.ndarray:
        """Token ids as unsigned 32-bit integers, without added special tokens."""
        if not text:
            return np.zeros(0, np.uint32)
        if UNCHECKED.search(text):
            return self._library_ids(text)
        if self.words:
            parts = WORD_SPLIT.findall(text.lower())
            if not parts:
                return np.zeros(0, np.uint32)
            return self.fast.encode_to_numpy(END_OF_WORD.join(parts) + END_OF_WORD)
        try:
            return self.fast.encode_to_numpy(text)
        except ValueError:  # its regex engine gives up on very long runs of white space
            return self._library_ids(text)

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
