"""Token ids of whole texts by a public tokenizer, for functions that run on Arrow batches.

Most words of a corpus are repeats, so each worker keeps the ids of the words it has met, in two generations of
bounded size. This is exact only for tokenizers that drop white space and never merge across it; the encoder
checks such properties on sample words and does without a shortcut whose property is missing.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

#: Words kept in each of the two generations.
REMEMBERED = 400_000
#: These split words for Python but are no white space for tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Runs that such tokenizers encode apart: letters, single digits, other signs.
RUNS = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")
#: Letters up to here have had the same properties in all versions of Unicode that are in use.
LAST_LETTER = 0x52F


class WordIds(dict):
    """Ids by word; a word that is missing is encoded and kept."""

    def __init__(self, tokenizer):
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.older: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        small = [c for c in map(chr, range(0x80, LAST_LETTER + 1))
                 if c.isalpha() and c == c.lower() == unicodedata.normalize("NFC", c)]
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in small}
        self.letters = {*small, *"abcdefghijklmnopqrstuvwxyz"}
        samples = "It's TEST, tests.&& (a1b22) Étude señor*** naïve_x ÜBER straße 3.5% жизнь".split()
        self.by_runs = True
        self.by_runs = all(self._encode(w) == self.whole(w) for w in samples)
        self.clear()

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _run(self, run: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(run)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, word: str) -> bytes:
        if "'" in word or "<" in word or "Σ" in word:  # short forms, control strings, a letter with two small forms
            return self.whole(word)
        small = word.lower()
        if word.isascii() and word.isprintable():
            if small.isalpha():
                return self._run(small) if small == word else self[small]
            return b"".join([self[r] if r.isalpha() else self._run(r) for r in RUNS.findall(small)])
        core = small.rstrip("!\"#$%&()*+,-./:;=?@[]_")
        if not self.letters.issuperset(core):
            return self.whole(word)
        return self._run(core.translate(self.spelling)) + (self._run(small[len(core):]) if core != small else b"")

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word) if self.by_runs else self.whole(word)
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Start a new generation once this one is full."""
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()


class TextEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.known = WordIds(Tokenizer.from_file(path))
        probe = "It's  one\tsmall\n\nTEST, isn't it?"
        self.by_word = self.known.whole(probe) == b"".join(map(self.known.whole, probe.split()))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        known = self.known
        for text in texts:
            if not text:
                yield b""
            elif self.by_word and not SEPARATORS.search(text):
                yield b"".join(map(known.__getitem__, text.split()))
                known.forget()
            else:
                yield known.whole(text)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and worker process."""
    return TextEncoder(path)


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The path of the word-level vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
