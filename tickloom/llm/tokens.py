"""Token ids of whole texts, encoding every distinct word once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Marks that end many words and never merge with a letter before them.
_ENDS = (".", ",")

#: How byte-level vocabularies spell the bytes that have no printable sign of their own.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
SHOWN_BYTES = dict(zip([b for b in range(256) if b not in _PRINTED], map(chr, range(256, 512))))

#: White space that a split at single blanks and line ends would not respect.
OTHER_SPACE = re.compile(r"[^\S \n]")

_ENCODERS: dict[tuple[str, bool], "WordEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_plain(word: str) -> bool:
    """Whether a word has only Latin letters, each of which stays one letter in lower case."""
    return word.isalpha() and max(word) < "\u0250" and "\u0130" not in word


class WordEncoder:
    """Ids of a text as little-endian unsigned 32-bit bytes, the same as encoding it in one go.

    Neither kind of vocabulary merges across a blank, so a text is the sequence of
    its words. With ``keeps_blanks`` a blank belongs to the word after it, which
    holds only where single blanks and line ends stand between words; any other
    text is encoded in one go. A special token spelt out in a text gets its own id,
    as the tokenizer's default settings have it.
    """

    def __init__(self, path: str, keeps_blanks: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._keeps_blanks = keeps_blanks
        self._known: dict[str, bytes] = {}
        self._after_blank: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", e.ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word of Latin letters, which is a single unit to the vocabulary's merges."""
        shown = (word if self._keeps_blanks else word.lower()).encode().decode("latin-1").translate(SHOWN_BYTES)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(shown)]).tobytes()

    def _learn(self, known: dict[str, bytes], words: Iterable[str], before: str = "") -> None:
        later, ended = [], []
        for w in words:
            if w in known:
                continue
            core = w[:-1] if w[-1:] in _ENDS and _is_plain(w[:-1]) else w
            if core is not w:
                ended.append((w, core))
            if core in known:
                continue
            if _is_plain(core):
                known[core] = self._word(before + core)
            else:
                known[core] = b""
                later.append(core)
        known.update(zip(later, self._encode([before + w for w in later])))
        for w, core in ended:
            if w[-1] not in self._known:
                self._known[w[-1]] = next(self._encode([w[-1]]))
            known[w] = known[core] + self._known[w[-1]]

    def ids(self, text: str) -> bytes:
        if len(self._known) + len(self._after_blank) > REMEMBERED_WORDS:
            self._known.clear()
            self._after_blank.clear()
        if not self._keeps_blanks:
            words = text.replace("\n", " ").split(" ")
            self._learn(self._known, set(words))
            return b"".join(map(self._known.__getitem__, words))
        lines = text.split("\n")
        if text.count(" ") + len(lines) != len(text.split()) or OTHER_SPACE.search(text):
            return next(self._encode([text]))
        split = [line.split(" ") for line in lines]
        self._learn(self._known, {"\n", *(words[0] for words in split)})
        self._learn(self._after_blank, {w for words in split for w in words[1:]}, " ")
        parts = []
        for words in split:
            parts += [self._known["\n"], self._known[words[0]], *map(self._after_blank.__getitem__, words[1:])]
        return b"".join(parts[1:])


def encoder(path: str, keeps_blanks: bool) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    key = path, keeps_blanks
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(path, keeps_blanks)
    return _ENCODERS[key]
