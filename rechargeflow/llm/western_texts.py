"""Fast token ids for texts in western letters.

A text is split into words and signs, and each of these is encoded once. The tokenizer
file's merges are given to a byte-pair encoder that is several times as fast as the
general tokenizer. It applies only to files with the settings below, and to texts whose
lower case, Unicode form and classes of characters are beyond doubt.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

from rechargeflow.llm.byte_level import CHARACTER_OF

# White space, ASCII signs and letters of Latin-1. A '<' may begin a special token.
_WESTERN_TEXT = re.compile("[\t-\r -;=-~À-ÖØ-öø-ÿ]*")
_LETTERS = "a-zß-öø-ÿ"
# Letters come first, being the most frequent; no other part begins with one.
_PARTS = re.compile(f"[{_LETTERS}]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^{_LETTERS}0-9\t-\r ]+")
_LONGEST_KEPT = 40
_WORD_END = "</w>"

# The settings of a tokenizer file that splits words like _PARTS does.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def _fits(file: dict) -> bool:
    """Whether a tokenizer file treats words as this module does."""
    steps, model = (file["pre_tokenizer"] or {}).get("pretokenizers", []), file["model"]
    return (
        (file["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": _SPLIT}, "Removed", True)
        and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        and model["type"] == "BPE" and model["end_of_word_suffix"] == _WORD_END
        and not (model["dropout"] or model["ignore_merges"] or model["continuing_subword_prefix"])
    )


class WesternTexts:
    """Token ids of western texts for a tokenizer file's content, as bytes of an array type.

    The file's first symbols are single bytes, and single bytes at a word's end. The encoder
    knows bytes only, so each symbol is written as a character of its own.
    """

    def __init__(self, content: str, code: str, kept_parts: int = 500_000):
        file = json.loads(content)
        self.usable = _fits(file)
        self.code, self.kept_parts = code, kept_parts
        self.kept: dict[str, bytes] = {}
        if not self.usable:
            return
        signs = [chr(c) for c in [*range(ord("!"), ord("~") + 1), *range(ord("ß"), 256)] if not chr(c).isupper() and chr(c) not in "<÷"]
        as_bytes = {s: [CHARACTER_OF[b] for b in s.encode()] for s in signs}
        inner = sorted({b for written in as_bytes.values() for b in written})
        symbols = inner + sorted({written[-1] + _WORD_END for written in as_bytes.values()})
        code = {symbol: chr(i) for i, symbol in enumerate(symbols)}
        self.inside = str.maketrans({s: "".join(code[b] for b in written) for s, written in as_bytes.items()})
        self.at_end = {s: "".join(code[b] for b in written[:-1]) + code[written[-1] + _WORD_END] for s, written in as_bytes.items()}

        vocabulary = file["model"]["vocab"]
        # Characters of two bytes are joined before any merge of the file.
        ranks = {bytes([b]): b for b in range(256)} | {c.encode(): 256 + ord(c) for c in code.values() if ord(c) > 127}
        self.ids = {ranks[c.encode()]: vocabulary[symbol] for symbol, c in code.items()}
        for i, merge in enumerate(file["model"]["merges"]):
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            stem = token.removesuffix(_WORD_END)
            written = [*stem[:-1], stem[-1] + token[len(stem):]]
            if all(symbol in code for symbol in written):
                ranks["".join(code[symbol] for symbol in written).encode()] = 512 + i
                self.ids[512 + i] = vocabulary[token]
        self.encoder = tiktoken.Encoding("western", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def covers(self, text: str) -> bool:
        """Whether :meth:`encode` gives the tokenizer's ids for a text."""
        return self.usable and _WESTERN_TEXT.fullmatch(text) is not None

    def _encode_part(self, part: str) -> bytes:
        written = part[:-1].translate(self.inside) + self.at_end[part[-1]]
        return array(self.code, map(self.ids.__getitem__, self.encoder.encode_ordinary(written))).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text that :meth:`covers` accepts."""
        parts = _PARTS.findall(text.lower())
        if len(self.kept) > self.kept_parts:
            self.kept.clear()
        new = set(parts).difference(self.kept)
        for part in new:
            self.kept[part] = self._encode_part(part)
        ids = b"".join(map(self.kept.__getitem__, parts))
        for part in new:
            if len(part) > _LONGEST_KEPT:
                del self.kept[part]
        return ids
