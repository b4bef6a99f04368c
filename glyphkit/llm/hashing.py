"""Word and shingle hashes of whole texts, computed for many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE_BYTES)] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (multiply and shift rounds)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers, one per position."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(1)) * _GOLDEN) | np.uint64(1)


_BY_PLACE = multipliers(256)


def slices(texts: list[str | None], most_bytes: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in UTF-8 (null: empty), in consecutive runs of about ``most_bytes``; a longer text makes
    a run of its own.  Yields the position of the first text with each run."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > most_bytes:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, with A-Z lower-cased, and the number of words per text."""
    global _BY_PLACE
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = ~_IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    at = np.flatnonzero(word)
    first = np.searchsorted(at, starts)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    if (longest := int(lengths.max())) > len(_BY_PLACE):
        _BY_PLACE = multipliers(longest)
    hashes = mix(np.add.reduceat((_FOLD[data[at]] + np.uint64(1)) * _BY_PLACE[place], first))
    counts = np.diff(np.searchsorted(starts, np.append(0, ends)))
    return hashes, counts


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words.  A text with fewer words has its
    whole word sequence as the only element; one without words has none."""
    hashes, counts = word_hashes(texts)
    by_place = multipliers(words + 1)
    out = []
    runs = None
    if len(hashes) >= words:
        runs = by_place[words:] * np.uint64(words)
        for k in range(words):
            runs = runs + hashes[k:len(hashes) - words + 1 + k] * by_place[k]
        runs = mix(runs)
    at = 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[at:at + n - words + 1]))
        elif n:
            whole = (hashes[at:at + n] * by_place[:n]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(whole + by_place[words:] * np.uint64(n)))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
