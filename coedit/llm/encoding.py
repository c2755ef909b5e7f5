"""Fast, exact encoding of texts with a tokenizer file.

Words repeat far more often than texts do, so each text is cut into pieces at
places no token can cross, and the tokenizer sees every distinct piece once.
Most cuts lie before a space that follows a non-space and precedes one:
byte-level splitting rules bind such a space to the word after it, and rules
that drop white space never look across it.  The ids of the pieces, joined,
are the ids of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct pieces a worker remembers before it forgets the rarer half (some 150 bytes each).
MAX_PIECES = 600_000
MAX_POOLED_IDS = 8_000_000
# Marks the cuts of a text while a batch is cut.
CUT = "\0"
# A comma or full stop that ends a word, and a line break between two lines: tokens begin there.
# What follows may have been cut off already.  Lower-casing gives the capital I with a dot a mark
# that joins what comes next.
_WORD_END = re.compile(r"[.,\n](?:(?<=[^\W_\u0130][.,])(?=[\s\0]|$)|(?<=\S\n)(?=\S))")
# A space beside other white space or at an end of the text.
_NEAR_SPACE = re.compile(r" (?:\s|$|(?<=\s )|(?<=^ ))")


def split_pieces(text: str) -> list[str]:
    """Pieces of ``text`` that encode independently; joined, they are the text."""
    head, *tail = text.split(" ")
    pieces = [head]
    for w in tail:
        # Runs of white space stay with the piece before them, but for a last
        # space right before a word.
        if w and not w[0].isspace():
            pieces.append(" " + w)
        else:
            pieces[-1] += " " + w
    return [p for p in pieces if p]


def _joined(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` with these starts and sizes, one after another."""
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    places += np.arange(len(places))
    return pool[places]


class TextEncoder:
    """Encodes texts to ids with the tokenizer at ``path``, without special tokens.

    ``load`` gives one encoder per file and worker process, so the pieces it
    knows serve all batches of the process.
    """

    _loaded: dict[str, TextEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The one token of a word, and no other, ends with the suffix or begins with a space.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.ends_word = np.array([t.endswith(suffix) for t in tokens]) if suffix else None
        self.begins_word = np.array([t.startswith("\u0120") for t in tokens])
        self._forget()

    @classmethod
    def load(cls, path: str) -> TextEncoder:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.uses = np.zeros(1 << 14, np.int32)
        self.used = 0

    def _forget_rare(self) -> None:
        """Makes room; the pieces that came up in most calls stay."""
        pieces, pool, starts = list(self.known), self.pool, self.starts
        kept = np.argsort(-self.uses[:len(pieces)], kind="stable")[:MAX_PIECES // 2]
        sizes = starts[kept + 1] - starts[kept]
        kept, sizes = (x[np.cumsum(sizes) <= MAX_POOLED_IDS // 2] for x in (kept, sizes))
        self._forget()
        self._remember([pieces[i] for i in kept], sizes, _joined(pool, starts[kept], sizes))

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new pieces, most of them joined to one text to save calls."""
        rest = []
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha() and "\u0130" not in p]
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            ids = np.array(self.tokenizer.encode("".join(part), add_special_tokens=False).ids, np.uint32)
            bounds = (np.flatnonzero(self.begins_word[ids]) if self.ends_word is None
                      else np.append(0, np.flatnonzero(self.ends_word[ids])[:-1] + 1))
            if len(bounds) == len(part) and bounds[0] == 0:
                self._remember(part, np.diff(np.append(bounds, len(ids))), ids)
            else:
                rest += part
        rest += [p for p in pieces if p[0] != " " or not p[1:].isalpha() or "\u0130" in p]
        if rest:
            found = [f.ids for f in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
            self._remember(rest, [len(f) for f in found], [i for f in found for i in f])

    def _remember(self, pieces: list[str], counts, ids: list[int] | np.ndarray) -> None:
        first = len(self.known)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        while first + len(pieces) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.starts[first + 1:first + len(pieces) + 1] = self.used + np.cumsum(counts)
        self.used += len(ids)
        self.known.update(zip(pieces, range(first, first + len(pieces))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit integers."""
        if len(self.known) > MAX_PIECES or self.used > MAX_POOLED_IDS:
            self._forget_rare()
        marked = [t.replace(" ", CUT + " ") if not _NEAR_SPACE.search(t)
                  else CUT.join(split_pieces(t)) for t in texts]
        marked = [_WORD_END.sub(CUT + r"\g<0>", t) for t in marked]
        lists = pc.split_pattern(pa.array(marked, pa.large_string()), CUT)
        pieces = lists.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = [i for i in np.flatnonzero(places < 0).tolist() if distinct[i]]
        self._learn([distinct[i] for i in missing])
        places[missing] = [self.known[distinct[i]] for i in missing]
        self.uses[places[places >= 0]] += 1
        at = places[pieces.indices.to_numpy()]
        first = self.starts[at]
        sizes = np.where(at < 0, 0, self.starts[at + 1] - first)
        ids, ends = _joined(self.pool, first, sizes), np.cumsum(sizes)
        last_piece = np.cumsum(pc.list_value_length(lists).to_numpy())
        out = np.split(ids, np.append(0, ends)[last_piece[:-1]]) if texts else []
        for i, text in enumerate(texts):
            if CUT in text:
                found = self.tokenizer.encode(text, add_special_tokens=False)
                out[i] = np.array(found.ids, np.uint32)
        return out


def encode_texts(path: str, texts, end_id: int | None = None,
                 slice_chars: int = 4_000_000) -> Iterator[np.ndarray]:
    """Yields the ids of every text in order, ``end_id`` appended; null counts as empty.

    Texts are encoded in slices of some ``slice_chars`` characters, which bounds
    the memory whatever the length of the input.
    """
    encoder = TextEncoder.load(path)
    end = np.array([] if end_id is None else [end_id], np.uint32)
    part: list[str] = []
    chars = 0
    for text in texts:
        part.append(text if isinstance(text, str) else "")
        chars += len(part[-1])
        if chars >= slice_chars:
            yield from (np.concatenate([ids, end]) for ids in encoder.encode(part))
            part, chars = [], 0
    yield from (np.concatenate([ids, end]) for ids in encoder.encode(part))
