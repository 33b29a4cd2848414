"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

from vidlake.llm.shipping import ship_by_value

# The split pattern of byte-level BPE, with possessive repeats, which find the same parts faster.
PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
           r"|\s++$|\s+(?!\S)|\s")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and added tokens with theirs, from a byte-level BPE file in ``tokenizers`` format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = byte_letters()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): number
            for token, number in spec["model"]["vocab"].items() if token not in added}, added


class Encoder:
    """Encodes texts to token ids; an added token's string in a text is that token."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> None:
        self.bpe = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=vocabulary[0],
                                     special_tokens=vocabulary[1])

    def ids(self, text: str | None) -> np.ndarray:
        """Little-endian unsigned 32-bit ids; none for a null or empty text."""
        return np.array(self.bpe.encode(text or "", allowed_special="all"), "<u4")

    def count(self, text: str | None) -> int:
        """How many tokens the text has."""
        return len(self.bpe.encode(text or "", allowed_special="all"))


ship_by_value(__name__)
