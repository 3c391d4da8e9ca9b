"""Token ids of whole texts: pieces that repeat across texts are encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: A space that white space or the end of the text follows.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r"(?= \S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with a byte-level BPE vocabulary of the tokenizers library.

    Such a vocabulary never merges across the space that starts a word.  A text is cut
    there, and each distinct piece goes through the library once; the ids are those of the
    whole text.  A text with a special token's string is encoded whole, since the library
    cuts around it first.  Past ``most`` pieces the memory of earlier ones is dropped.
    """

    def __init__(self, path: str, most: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")     # tasks already use every core
        self._library = Tokenizer.from_file(path)
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._most = most
        self._known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if any(s in text for s in self._special):
            return [text]
        if _LOOSE_SPACE.search(text):
            return _WORD_START.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces, a few at a time, as the library's results are large."""
        for i in range(0, len(pieces), 2000):
            part = pieces[i:i + 2000]
            for piece, coded in zip(part, self._library.encode_batch_fast(part, add_special_tokens=False)):
                self._known[piece] = array("I", coded.ids).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        texts = iter(texts)
        while part := list(islice(texts, 50)):
            if len(self._known) > self._most:
                self._known = {}
            cut = [self._pieces(t) for t in part]
            self._learn(list(set(chain.from_iterable(cut)).difference(self._known)))
            for pieces in cut:
                yield np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), np.uint32)
