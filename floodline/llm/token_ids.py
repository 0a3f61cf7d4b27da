"""Token ids of text by a byte-pair vocabulary, remembered between texts.

A tokenizer that drops white space treats what stands between blanks on its
own, so its ids can be kept in a table.  Text that is not in the table is
merged by ``tiktoken``, several times faster than the ``tokenizers`` library
itself, if the vocabulary allows it: its ids must be in merge order.  The
mark for a word's end becomes a byte that UTF-8 never uses.  Anything but
Latin letters, whose normal forms need more care, goes to ``tokenizers``.
"""

from __future__ import annotations

import json
from array import array

import regex
import tiktoken
from tokenizers import Tokenizer

#: Entries kept; the table starts again when it has more.
REMEMBERED = 250_000
_LAST_LATIN = "ɏ"
_WORD_END, _END_BYTE = "</w>", b"\xff"


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenIds(dict):
    """Ids, as little-endian unsigned 32-bit numbers, by the text between blanks."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merger, self.pattern = self._merger(json.loads(definition))

    @staticmethod
    def _merger(parts: dict) -> tuple[tiktoken.Encoding | None, regex.Pattern | None]:
        model, steps = parts["model"], (parts.get("normalizer") or {}).get("normalizers", [])
        vocabulary, merges = model.get("vocab"), model.get("merges")
        if model.get("end_of_word_suffix") != _WORD_END or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
            return None, None
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        if any(vocabulary["".join(pair)] != 512 + k for k, pair in enumerate(pairs)):
            return None, None
        special = {t["content"] for t in parts["added_tokens"]}
        byte_of = _byte_characters()
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in special:
                core = token.removesuffix(_WORD_END)
                ranks[bytes(byte_of[c] for c in core) + _END_BYTE * (core != token)] = rank
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), regex.compile(pattern)

    def __missing__(self, text: str) -> bytes:
        if self.merger is None or "<|" in text or not text.isascii() and max(text) > _LAST_LATIN:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            ids = array("I")
            lower = text.lower()
            for word in [lower] if lower.isalpha() else self.pattern.findall(lower):
                ids.extend(self.merger._core_bpe.encode_single_piece(word.encode() + _END_BYTE))
        self[text] = found = ids.tobytes()
        return found

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
