"""Byte-level BPE token ids from a public vocabulary file of ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to an array of ids; the end-of-text mark in a text is one id.

    ``path`` names the vocabulary's ``.tiktoken`` form.  Its fast library gives up on about a million
    white-space characters in a row; such texts are read with the ``.json`` form beside it.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            patient = load_patient_encoder(os.path.splitext(path)[0] + ".json")
            return np.array(patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


@lru_cache(maxsize=2)
def load_patient_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
