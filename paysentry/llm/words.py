"""Hashes of the words of a text, in bounded memory however long the text or a word is."""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes worked on at a time
BASE = 0x5851F42D4C957F2D
LETTER = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits over the whole number."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Words are what stands between ``separators``, a mark for each of the 256 bytes."""

    def __init__(self, separators: np.ndarray):
        self.separators, self.up, self.down = separators, _powers(BASE), _powers(pow(BASE, -1, 2**64))

    def word_hashes(self, text: bytes) -> np.ndarray:
        """A 64-bit hash for each word of a text, in order."""
        found, open_word, size = [], np.empty(0, np.uint64), 0  # the word that the last piece ended in, and its length there
        for at in range(0, len(text), PIECE):
            raw = np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)
            between = self.separators[raw]
            edge = np.flatnonzero(np.diff(~between, prepend=False, append=False))
            start, end = edge[::2], edge[1::2]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[raw] * self.up[:len(raw)], dtype=np.uint64)])
            words, sizes = (total[end] - total[start]) * self.down[start], end - start
            if size and not between[0]:  # it goes on
                words[:1] = open_word + words[:1] * np.uint64(pow(BASE, size, 2**64))
                sizes[0] += size
            elif size:
                found.append(open_word)
            whole = len(words) - (not between[-1])
            found.append(words[:whole])
            open_word, size = words[whole:], int(sizes[whole:].sum())
        return mixed(np.concatenate([*found, open_word]))
