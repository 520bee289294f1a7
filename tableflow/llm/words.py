"""Token ids of whole texts, encoded word by word through a cache.

A subword tokenizer never merges across the start of a word, so the ids of a text are the ids of its
words in order. Most words recur, and a dictionary lookup is far cheaper than encoding again.

Most of the time for a new word goes to normalising and splitting it, not to its subwords. Words of Latin letters and common
punctuation skip that: a table, taken from the tokenizer itself, says what it makes of each letter.
"""

from __future__ import annotations

import os
import re
from array import array

# A space before more white space or the end: there the white space itself may merge into tokens.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
# Letters up to here never combine with one another, so each is normalised on its own.
_LETTERS_END = 0x250


class _Words(dict):
    """Ids of words that follow a space; encodes a missing word and keeps it while there is room."""

    def __init__(self, encode, room: int, longest: int = 48):
        super().__init__()
        self._encode, self._room, self._longest = encode, room, longest

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < self._room and len(word) <= self._longest:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids, equal to encoding them whole."""

    def __init__(self, tokenizer_file: str, cached_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._words = _Words(self._word, cached_words)
        self._read_letters()

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab(with_added_tokens=True).values(), default=0)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _read_letters(self) -> None:
        """Learn what the tokenizer turns each letter into before it looks for subwords, and what it puts for the space."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._model, self._runs, self._marks = self._tokenizer.model, None, {}
        if splitter is None or any(t.content.strip().isalpha() for t in self._tokenizer.get_added_tokens_decoder().values()):
            return

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        x, spaced = parts("x"), parts(" x")
        if len(x) != 1 or len(spaced) != 1 or not spaced[0].endswith(x[0]) or parts("x.x") != [*x, *parts("."), *x]:
            return
        self._space, self._letters = spaced[0].removesuffix(x[0]), {}
        for letter in filter(str.isalpha, map(chr, range(_LETTERS_END))):
            between = parts(f"x{letter}x")
            if len(between) == 1:
                self._letters[ord(letter)] = between[0].removeprefix(x[0]).removesuffix(x[0])
        letters = "".join(map(chr, self._letters))
        self._runs = re.compile(rf"([{letters}]++)([.,;:!?]*+\n?)")
        self._plain = re.compile(rf"(?:[{letters}]++[.,;:!?]*+\n?)+")

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        if self._runs is None or not self._plain.fullmatch(word):
            return self._whole(" " + word)
        ids, space = array("I"), self._space
        for letters, marks in self._runs.findall(word):
            ids.extend([token.id for token in self._model.tokenize(space + letters.translate(self._letters))])
            if marks:
                if marks not in self._marks:
                    self._marks[marks] = array("I", self._tokenizer.encode(marks, add_special_tokens=False).ids)
                ids.extend(self._marks[marks])
            space = ""
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _LOOSE_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return (self._whole(first) if first else b"") + b"".join(map(self._words.__getitem__, rest))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder of this file; its cache serves all tasks that the process runs."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
