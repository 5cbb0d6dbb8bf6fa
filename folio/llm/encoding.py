"""Token ids of whole texts, encoded a chunk at a time with a memory of chunks seen before.

Both kinds of tokenizer used here split a text at white space before they merge anything, so no token crosses
such a split, and the ids of a text are the ids of its chunks put one after another. Words repeat; encoding each
distinct chunk once is several times faster than encoding running text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation as PUNCTUATION

import numpy as np
from tokenizers import Tokenizer

# The characters with the Unicode property White_Space, at which the tokenizers split.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[^{WHITE_SPACE}]+")
# A byte-level tokenizer gives one space to the word behind it and the rest of a longer gap to itself.
SPACED_WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Words that neither kind of tokenizer splits before it merges; normalizing changes nothing but their case.
LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_characters() -> np.ndarray:
    """The character that stands for each byte in byte-level models; a line feed keeps its own, to part words.

    Bytes that are no printable Latin-1 character are numbered from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return np.array([b if b in printable or b == 10 else 256 + others.index(b) for b in range(256)], "<u4")


BYTE_CHARACTERS = byte_characters()


class ChunkEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    `keeps_spaces` tells whether white space has tokens of its own. `memory` bounds the number of chunks that are
    remembered; chunks beyond it are encoded each time they occur, so the results never depend on it.
    """

    def __init__(self, path: str, keeps_spaces: bool, memory: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks = SPACED_WORDS if keeps_spaces else WORDS
        self.model = self.tokenizer.model
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = normalizer.normalize_str if normalizer else str
        self.lowers = normal("A") == "a"
        letters = " " * keeps_spaces + "".join(c for c in map(chr, range(256)) if LETTERS.fullmatch(c) and c != " ")
        pieces = splitter.pre_tokenize_str(normal(letters)) if splitter else []
        self.merges_letters = [p for p, _ in pieces] == [self._spelled(letters)]
        self.memory = memory
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        """The ids of any texts, one at a time: batches would start threads, which cost more than they save here."""
        found = (self.tokenizer.encode(t, add_special_tokens=False) for t in texts)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _spelled(self, words: str) -> str:
        data = (words.lower() if self.lowers else words).encode()
        return BYTE_CHARACTERS[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")

    def _merged(self, words: list[str]) -> list[bytes]:
        """The ids of words of `LETTERS`, from the tokenizer's model alone: nothing is left to split or normalize."""
        found = list(map(self.model.tokenize, self._spelled("\n".join(words)).split("\n") if words else []))
        data = np.array([t.id for tokens in found for t in tokens], "<u4").tobytes()
        ends = np.cumsum([0, *(4 * len(tokens) for tokens in found)]).tolist()
        return [data[a:b] for a, b in pairwise(ends)]

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of new chunks. Punctuation that ends a chunk behind a letter is split from it by the tokenizers too."""
        ends = {c: word for c in new if c[-1] in PUNCTUATION and (word := c.rstrip(PUNCTUATION))[-1:].isalpha()}
        parts = {*ends.values(), *(c[len(word):] for c, word in ends.items())}
        bare = new.difference(ends) | parts.difference(self.known)
        words = list(filter(LETTERS.fullmatch, bare)) if self.merges_letters else []
        found = dict(zip(words, self._merged(words), strict=True))
        others = list(bare.difference(found))
        found.update(zip(others, self._encoded(others), strict=True))
        for c, word in ends.items():
            mark = c[len(word):]
            found[c] = (found.get(word) or self.known[word]) + (found.get(mark) or self.known[mark])
        return found

    def encode(self, texts: list[str], at_once: int = 1_000_000) -> Iterator[bytes]:
        """The ids of each text. Texts are taken together up to `at_once` characters, which bounds the memory used.

        A text that spells out a special token is encoded in one piece.
        """
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= at_once or end == len(texts):
                yield from self._together(texts[start:end])
                start, size = end, 0

    def _together(self, texts: list[str]) -> list[bytes]:
        whole = {i for i, text in enumerate(texts) if any(s in text for s in self.special)}
        split = [[] if i in whole else self.chunks.findall(text) for i, text in enumerate(texts)]
        full = len(self.known) >= self.memory
        found = self._learn(set().union(*split).difference(self.known))
        self.known.update(found)
        ids = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for i in whole:
            ids[i] = self._encoded([texts[i]])[0]
        if full:
            for c in found:
                del self.known[c]
        return ids


@lru_cache(maxsize=2)
def encoder(path: str, keeps_spaces: bool) -> ChunkEncoder:
    """The encoder of this Python process, kept from task to task."""
    return ChunkEncoder(path, keeps_spaces)
