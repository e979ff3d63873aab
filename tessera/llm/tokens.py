"""Token ids of whole texts, with the `tokenizers` library inside Spark tasks.

``TokenEncoder`` turns a text into little-endian unsigned 32-bit ids.  A text
repeats most of its words, so for vocabularies that drop white space each
distinct word is encoded once and then looked up; other vocabularies encode the
text in one call.  Both ways give the ids of ``Tokenizer.encode``.
"""

from __future__ import annotations

import os
import re
import string
from itertools import chain

import numpy as np

#: Letters, then ASCII punctuation without apostrophes: such a word is split only between the two.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
MARKS = string.punctuation.replace("'", "")
WORD_END = "</w>"
_encoders: dict[int, TokenEncoder] = {}


def default_tokenizer() -> str:
    """The vocabulary file used when a job names none, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TokenEncoder:
    """Encodes texts with one vocabulary; remembers the ids of recent words, at most twice ``recent_words``."""

    def __init__(self, spec: str, end_id: int = 2, recent_words: int = 300_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.sentence_ends = np.array(sorted(
            i for token, i in vocabulary.items() if set(token.removesuffix(WORD_END)) & set(".!?")
            and not set(token.removesuffix(WORD_END)) - set(".!?\"')")), dtype=np.uint32)
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.recent_words = recent_words
        self.by_word: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.drops_space = self._whole("ab cd") == self._whole("ab") + self._whole(" \n cd ")
        # The same merges without the vocabulary's own clean-up, which plain words in lower case don't need.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        letters = [chr(c) * n for c in range(33, 256) for n in (1, 2) if PLAIN_WORD.fullmatch(chr(c))]
        self.lower_is_enough = self._whole(" ".join(letters)) == self._ids(self.merges, [w.lower() for w in letters]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text (NULL counts as empty) and the end id, as bytes."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """``encode`` for many texts, whose new words are learned together."""
        if not self.drops_space:
            return [(self._whole(text) if text else b"") + self.end for text in texts]
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if len(self.by_word) > self.recent_words:
            self.by_word, self.older = {"": b""}, self.by_word
        missing = set(chain.from_iterable(split)).difference(self.by_word)
        new = missing.difference(self.older)
        self.by_word.update((word, self.older[word]) for word in missing - new)
        if new:
            self._learn(new)
        return [b"".join(map(self.by_word.__getitem__, words)) + self.end for words in split]

    def _learn(self, words: set[str]) -> None:
        """Encode new words: plain ones as one text, cut again where a word's last token stands.

        A plain word is its letters in lower case and the marks after them; either may be known as a word.
        """
        plain = []
        for word in words if self.lower_is_enough else ():
            letters = word.rstrip(MARKS)
            if letters.isascii() and letters.isalpha() or PLAIN_WORD.fullmatch(word):
                plain.append((word, letters.lower(), word[len(letters):]))
        by_part = {part: self.by_word.get(part) or self.older.get(part) for _, *both in plain for part in both}
        by_part[""] = b""
        parts = [part for part, ids in by_part.items() if ids is None]
        ids = self._ids(self.merges, parts)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) == len(parts):
            data, cuts = ids.tobytes(), [0, *ends.tolist()]
            by_part.update((part, data[a:b]) for part, a, b in zip(parts, cuts, cuts[1:]))
            self.by_word.update((w, by_part[a] + by_part[b]) for w, a, b in plain)
            words = words.difference(w for w, _, _ in plain)
        other = list(words)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.by_word[word] = np.array(found.ids, dtype="<u4").tobytes()


def shared_spec(spark, tokenizer_path: str | None):
    """The vocabulary file's content as a broadcast variable, so executors need no copy of the file."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder_of(spec) -> TokenEncoder:
    """This worker's encoder for a broadcast vocabulary, kept between tasks."""
    key = hash(spec.value)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = TokenEncoder(spec.value)
    return _encoders[key]
