"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before pairs of bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The id after the last of the vocabulary, used to end documents in token files.
END_OF_TEXT = 50256

#: What the vocabulary calls that id.
END_OF_TEXT_NAME = "<|endoftext|>"


@lru_cache(maxsize=2)
def tokenizer(folder: str, named: bool = False) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids by the 50k byte-level vocabulary in ``folder``.

    The name of the end-of-text id inside a text is ordinary text, or that id if ``named``.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-bpe-50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT_NAME: END_OF_TEXT})

    def encode(text: str) -> np.ndarray:
        special = named and END_OF_TEXT_NAME in text
        ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
        return np.array(ids, dtype=np.uint32)

    return encode


def tokenizer_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
