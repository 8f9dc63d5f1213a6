"""Token ids of whole texts by public tokenizer files."""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass

import numpy as np

# How byte-level BPE cuts a text into pieces before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters outside Latin, Greek, Cyrillic and common punctuation, whose classes may
# depend on the Unicode version of the library that reads the pattern.
UNCOMMON = re.compile("[^\t\n\r -~ -ȳΑ-ΡΣ-ωЀ-ҁ‐-‧‰-›€]")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's name and content, small enough to travel with every task."""

    name: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as f:
            return cls(os.path.basename(path), f.read())

    @property
    def version(self) -> str:
        return hashlib.sha256(self.data).hexdigest()

    def encoder(self) -> SentencePieceEncoder | JsonEncoder:
        return SentencePieceEncoder(self.data) if self.name.endswith(".model") else JsonEncoder(self.data)


class SentencePieceEncoder:
    """Ids of a text by a ``.model`` file, without begin or end ids."""

    def __init__(self, data: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=data)

    def ids(self, text: str | None) -> np.ndarray:
        return np.array(self._model.encode(text or "", num_threads=1), np.uint32)

    def pieces(self) -> list[tuple[str, bool]]:
        """Every token by id, and whether it stands for a single byte."""
        return [(self._model.id_to_piece(i), self._model.is_byte(i)) for i in range(self._model.get_piece_size())]


class JsonEncoder:
    """Ids of a text by a ``.json`` file, without added special tokens.

    The ``tokenizers`` library defines the ids.  For plain byte-level BPE files
    ``tiktoken`` gives the same ones about five times as fast; it takes the texts
    without special tokens' strings or uncommon characters.  It gives up on very long
    runs of white space, which then go to ``tokenizers`` as well.  ``special_as_text``
    reads special tokens' strings inside texts as ordinary text.
    """

    def __init__(self, data: bytes, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_buffer(data)
        self._model.encode_special_tokens = special_as_text
        spec = json.loads(data)
        self._special = [t["content"] for t in spec.get("added_tokens") or ()]
        self._fast = _byte_level(spec)

    def ids(self, text: str | None) -> np.ndarray:
        text = text or ""
        if self._fast and not UNCOMMON.search(text) and not any(t in text for t in self._special):
            try:
                return self._fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern matcher ran out of stack
                pass
        return np.array(self._model.encode(text, add_special_tokens=False).ids, np.uint32)

    def vocabulary(self) -> dict[str, int]:
        """Every token's id, special ones too."""
        return self._model.get_vocab(with_added_tokens=True)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters stand for their own byte, the characters from 256 on for the other bytes in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def is_byte_level(spec: dict) -> bool:
    """Whether a file describes plain byte-level BPE, which cuts texts by ``BYTE_LEVEL_PATTERN``."""
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    return bool(plain) and not spec.get("normalizer") and spec["model"].get("type", "BPE") == "BPE"


def _byte_level(spec: dict):
    """The same tokenizer for ``tiktoken``, or None if the file is of another kind."""
    import tiktoken

    if not is_byte_level(spec):
        return None
    model = spec["model"]
    special = {t["content"] for t in spec.get("added_tokens") or ()}
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or sorted(vocabulary.values()) != list(range(len(vocabulary))):
        return None  # ids don't follow the order of merging
    octet = byte_of_character()
    ranks = {bytes(octet[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
