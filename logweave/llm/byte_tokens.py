"""Token ids of byte-level tokenizers, without the cost of their general machinery."""

from __future__ import annotations

import base64
import json
import os

import numpy as np

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary stands for: printable ones stand for themselves, the rest follow from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level tokenizer from its JSON definition.

    ``plain`` takes the names of special tokens within a text for ordinary text.
    Ids are those of the ``tokenizers`` library. Vocabularies whose merges are in
    the order of their ids are handed to ``tiktoken``, which takes a third of the
    time; others, and texts that it cannot split, go to ``tokenizers``.
    """

    def __init__(self, definition: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task per core already
        from tokenizers import Tokenizer
        self.general = Tokenizer.from_str(definition)
        self.general.encode_special_tokens = plain
        parts, letters = json.loads(definition), byte_letters()
        vocabulary = parts["model"]["vocab"]
        special = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, k in vocabulary.items():
            self.pieces[k] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, k in special.items():
            self.pieces[k] = token.encode()
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
        splits = parts.get("pre_tokenizer") or {}
        self.quick = None
        if merged == sorted(merged) and not parts.get("normalizer") and splits.get("type") == "ByteLevel" and splits.get("use_regex", True) \
                and not splits.get("add_prefix_space"):
            import tiktoken
            ranks = {self.pieces[k]: k for t, k in vocabulary.items() if t not in special}
            self.quick = tiktoken.Encoding(base64.b16encode(os.urandom(4)).decode(), pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={} if plain else special)

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers."""
        if self.quick:
            try:
                return self.quick.encode_to_numpy(text, allowed_special="all", disallowed_special=())
            except ValueError:          # white space too long for its regular expressions
                pass
        return np.array(self.general.encode(text, add_special_tokens=False).ids, np.uint32)
