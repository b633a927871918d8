"""Token ids of whole texts, encoded on the executors with a public tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import compress, count
from operator import not_

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000
LONGEST_CACHED_WORD = 24
WORDS_AT_ONCE = 50_000

#: Lower-case letters that stay as they are when a text is normalised, then common marks.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?*&$#%]*)")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words.

    It is right for the word-level BPE file, which lowers case, drops white space and splits
    letters from marks: the ids of a text are those of its pieces between spaces and line
    breaks, one after the other. New words of plain letters skip the normalising steps, which
    would leave them as they are, and go to the same BPE model many at a time; each ends with a
    token of its own kind. Any other piece takes the full path. The memory starts anew when it
    is full.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        octets = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.octets = {i: octets.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, four bytes each; a null text counts as empty.

        New words are learned for some documents at a time.
        """
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append((text or "").replace("\n", " ").split(" "))
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, documents: list[list[str]]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = [list(map(self.get, words)) for words in documents]
        gaps = [list(compress(count(), map(not_, ids))) for ids in found]
        unknown = {words[k] for words, gap in zip(documents, gaps) for k in gap}
        self._learn(unknown)
        for words, ids, gap in zip(documents, found, gaps):
            for k in gap:
                ids[k] = self[words[k]]
        for word in unknown:
            if len(word) > LONGEST_CACHED_WORD:
                del self[word]
        return list(map(b"".join, found))

    def _learn(self, words: set[str]) -> None:
        letters, split = set(), {}
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                letters.add(word)
            elif plain := PLAIN_WORD.fullmatch(word.lower()):
                split[word] = plain.groups()
                if plain[1] not in self:
                    letters.add(plain[1])
            else:
                self[word] = self._full(word)
        if letters:
            line = " ".join([word if word.isascii() else word.translate(self.octets)
                             for word in letters])
            ids = np.array(self.plain.encode_batch_fast([line], add_special_tokens=False)[0].ids,
                           "<u4")
            packed, start = ids.tobytes(), 0
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            for word, end in zip(letters, ends, strict=True):
                self[word] = packed[start:end]
                start = end
        for word, (plain, marks) in split.items():
            if marks and marks not in self:
                self[marks] = self._full(marks)
            self[word] = self[plain] + self[marks] if marks else self[plain]

    def _full(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
