"""How byte-level tokenizer files write bytes: each is one visible character."""

from __future__ import annotations

# Visible signs of Latin-1 stand for themselves; all other bytes, in order, are the characters from 256 on.
_VISIBLE = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
CHARACTER_OF = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
BYTE_OF = {c: b for b, c in CHARACTER_OF.items()}
