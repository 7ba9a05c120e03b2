"""Texts as sequences of lower-case words, and hashes of all windows of their words."""

from __future__ import annotations

import numpy as np

# Words are runs of digits, letters a to z and non-ASCII characters; all else separates them.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_BASE = 0x9E3779B97F4A7C15
_powers = _inverses = np.ones(1, np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, in UTF-8."""
    return (text or "").encode("utf-8").translate(NORMAL).split()


class WordWindows:
    """The words of a text joined by spaces, with the place of each word."""

    def __init__(self, words: list[bytes]):
        self.joined = b" ".join(words)
        letters = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(letters == 32)
        self.size = len(words)
        self.starts, self.ends = np.r_[0, gaps + 1], np.r_[gaps, len(letters)]
        global _powers, _inverses
        if len(_powers) <= len(letters):
            size = 2 * len(letters) + 1
            _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * _powers[: len(letters)], out=self._sums[1:])

    def hashes(self, words: int) -> np.ndarray:
        """A hash of every window of so many words, from one running sum over the text.

        Equal windows have equal hashes in every text.
        """
        if words > self.size:
            return np.zeros(0, np.uint64)
        first, last = self.starts[: self.size - words + 1], self.ends[words - 1 :]
        hashes = (self._sums[last] - self._sums[first]) * _inverses[first]
        return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)

    def window(self, at: int, words: int) -> bytes:
        """The words of one window, joined by spaces."""
        return self.joined[self.starts[at] : self.ends[at + words - 1]]
