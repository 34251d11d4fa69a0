"""Normalise and pre-tokenise text for byte-pair encoding, as specified by a tokenizer file.

The tokenizers library is the reference implementation but is slow, so a Python fast path handles every chunk whose
characters both treat identically. Their Unicode tables differ, so each character is probed once and the result cached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from tokenizers import Tokenizer

# The split pattern used by a byte-level pre-tokeniser.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Maps byte-level vocabulary characters to bytes. Printable bytes keep their code point; the rest start at 256.
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# Matches a few thousand characters, ending where a whitespace run begins. No pipeline step crosses such a boundary.
_CHUNK_PATTERN = re.compile(r".{1,4096}.*?(?:(?<=\S)(?=[ \n])|\Z)", re.DOTALL)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


class Pretokenizer:
    """Supports NFC, lowercasing and a single regex matching the pre-tokens; raises `ValueError` for anything else."""

    def __init__(self, spec: dict):
        match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
                pattern = BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]:
                pass
            case _:
                raise ValueError(
                    "Only byte-level pre-tokenisers with one pattern and no added space are supported."
                )
        self._pattern = regex.compile(pattern)
        drops_spaces = not self._pattern.search(" \t\n")
        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        self._normal_forms = [
            step["type"]
            for step in steps
            if not (drops_spaces and step == _COLLAPSE_SPACES)
        ]
        if self._normal_forms not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
            raise ValueError(f"The normaliser {self._normal_forms} is not supported.")
        empty_vocab_spec = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._treated_alike: dict[str, bool] = {}

    def _own_pieces(self, text: str) -> list[str]:
        return self._pattern.findall(
            text.lower() if "Lowercase" in self._normal_forms else text
        )

    def _library_pieces(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pretokens = self._library.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [
            bytes(map(CHAR_TO_BYTE.get, pretoken)).decode() for pretoken, _ in pretokens
        ]

    def _is_ordinary(self, chunk: str) -> bool:
        characters = set(chunk)
        for character in characters.difference(self._treated_alike):
            probe = character.join(["a", "a1", "1!", "! ", " a", ""])
            self._treated_alike[character] = self._own_pieces(
                probe
            ) == self._library_pieces(probe)
        is_normalized = "NFC" not in self._normal_forms or unicodedata.is_normalized(
            "NFC", chunk
        )
        return is_normalized and all(map(self._treated_alike.get, characters))

    def pieces(self, text: str) -> Iterator[pa.Array]:
        """Yield the text's normalised pre-tokens in order, in batches of several hundred."""
        for chunk in _CHUNK_PATTERN.findall(text):
            split = (
                self._own_pieces if self._is_ordinary(chunk) else self._library_pieces
            )
            yield pa.array(split(chunk), pa.string())
