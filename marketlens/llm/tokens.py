"""Token ids of whole texts, fast on text with many repeated words.

A vocabulary with word ends never joins text across white space, so a text's ids
are those of its words put together.  Words seen before come from memory; new
ones of a batch are encoded in one call.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: How a lower-cased word splits further, as in the vocabulary file's own pattern.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Texts with these go to the tokenizer whole: special tokens, and characters that Python splits or lower-cases otherwise.
ODD = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ")
#: Words, and pieces of words, in each of the two generations that a process remembers.
REMEMBERED = 200_000
#: Characters of text whose new words are encoded together.
TOGETHER = 200_000

# Spark's tasks already use all cores.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class WordEncoder:
    """Ids of texts under a lower-casing vocabulary whose last piece of a word ends in ``</w>``.

    Memory holds two generations of words.  When the newer one is full it becomes
    the older one, whose words are dropped unless they are used again; so frequent
    words stay and rare ones go.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.whole = Tokenizer.from_file(path)
        self.bare = Tokenizer(self.whole.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def recall(self, words: set[str]) -> set[str]:
        """Move those of ``words`` that the older generation holds to the newer one; return the unknown ones."""
        known = self.older.keys() & words
        self.newer.update(zip(known, map(self.older.__getitem__, known)))
        return words - known

    def learn(self, words: set[str]) -> None:
        """Put the ids of ``words``, which the newer generation lacks, into it."""
        unknown = self.recall(words)
        plain = {word for word in unknown if word.isascii() and word.isalpha()}
        split = {word: PIECES.findall(word) for word in unknown - plain}
        new = list(plain | self.recall(set().union(*split.values()).difference(self.newer) - plain))
        for at in range(0, len(new), 5000):
            part = new[at : at + 5000]
            ids = np.array(self.bare.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                raw, stops = ids.astype("<u4").tobytes(), (ends * 4).tolist()
                self.newer.update(zip(part, (raw[a:b] for a, b in zip([0, *stops], stops))))
            else:
                self.newer.update((piece, self.exact(piece)) for piece in part)
        for word, pieces in split.items():
            self.newer[word] = b"".join(map(self.newer.__getitem__, pieces))

    def exact(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a missing text has none."""
        out, at = [], 0
        while at < len(texts):
            words, missing, held = [], set(), 0
            while at < len(texts) and held < TOGETHER:
                text = texts[at] or ""
                if any(mark in text for mark in ODD):
                    words.append(None)
                else:
                    words.append((text if text.isascii() else unicodedata.normalize("NFC", text)).lower().split())
                    missing.update(set(words[-1]).difference(self.newer))
                held, at = held + len(text), at + 1
            if missing:
                self.learn(missing)
            first = at - len(words)
            out += [self.exact(texts[first + i]) if w is None else b"".join(map(self.newer.__getitem__, w)) for i, w in enumerate(words)]
            if len(self.newer) > self.remembered:
                self.older, self.newer = self.newer, {}
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for the vocabulary file."""
    return WordEncoder(path)


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
