"""Character n-grams of many texts at once, as slots of a hash table."""

from __future__ import annotations

import numpy as np

TABLE_BITS = 18
SPACE = 32


def text_chars(texts: list[str], digits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, and the number of the text each is from.

    Letters keep their bytes (digits too, if wanted); all else is a space.
    Every text begins and ends with one.
    """
    data = [f" {t} ".lower().encode("utf-8", "replace") for t in texts]
    kept = np.array([b if b >= 128 or chr(b).isalpha() or digits and chr(b).isdigit() else SPACE
                     for b in range(256)], np.uint8)
    chars = kept[np.frombuffer(b"".join(data), np.uint8)]
    return chars, np.repeat(np.arange(len(texts), dtype=np.int32), [len(d) for d in data])


def ngrams(chars: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams of ``sizes`` (3 and more) and the places where they start.

    An n-gram may take in the space at either end of a word but none inside.
    """
    space, value = chars == SPACE, chars.astype(np.uint32)
    rolled, inner = value, np.zeros(len(chars), bool)
    slots, starts = [], []
    for n in range(2, max(sizes) + 1):
        # rolled[i] covers n bytes from i on; inner[i] tells of a space among those between.
        rolled = rolled[:-1] * np.uint32(0x01000193) ^ value[n - 1:]
        inner = inner[:-1] | space[n - 2:-1] if n > 2 else inner[:-1]
        if n in sizes:
            good = np.flatnonzero(~inner)
            slots.append(rolled[good] * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS))
            starts.append(good)
    return np.concatenate(slots), np.concatenate(starts)
