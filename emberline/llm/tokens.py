"""Token ids of whole texts, with a memory for words seen before."""

from __future__ import annotations

import functools
import os
import re

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words kept in memory, and the longest of them in characters.
KNOWN_WORDS = 800_000
LONGEST_KNOWN = 48

# Marks that may follow a word, and are always encoded apart from it.
_ENDINGS = ".,;:!?#$%&*()|<>+-=/"
# Letters below this one have no other spelling in Unicode.
_BEYOND_LATIN = "\u0180"
# Stands before a part that follows no space.
_NO_SPACE = "\ud801"
# A space inside a longer run of white space belongs to one token with it.
_INNER_SPACE = re.compile(r"(?<=\s) (?=\s)")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``.

    Tokens never span the boundary before a single space, so a text is cut
    there and each distinct part is encoded once. That suits tokenizers that
    either drop white space (``keeps_space=False``) or attach one space to the
    word after it (byte-level ones, ``keeps_space=True``). The former are expected
    to lower the case of letters.

    Most parts are a word of Latin letters, perhaps with a full stop or comma. Both
    are single pieces for the tokenizer's model, which is asked directly and once
    for each word, whatever follows it.

    The dictionary holds the ids of parts seen before.
    """

    def __init__(self, path: str, keeps_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.keeps_space = keeps_space
        self.words: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {"": b""}
        ((self.space, _),) = self.as_bytes.pre_tokenize_str(" ")
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.line_break = self.encode_any("\n")

    def parts(self, text: str) -> list[str]:
        """``text`` cut before its single spaces, without those spaces. A mark
        stands before the first part of a text when spaces matter."""
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        if " " in text and _INNER_SPACE.search(text):
            # Protect inner spaces from the cut by a character that no text holds.
            parts = [p.replace("\ud800", " ") for p in _INNER_SPACE.sub("\ud800", text).split(" ")]
        else:
            parts = text.split(" ")
        parts[0] = _NO_SPACE + parts[0]
        return parts

    def encode_any(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def encode_word(self, word: str) -> bytes:
        if word.isascii():  # whose bytes, but for the space, stand for themselves
            word = word.replace(" ", self.space)
        else:
            ((word, _),) = self.as_bytes.pre_tokenize_str(word)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(word)])

    def encode_part(self, part: str) -> bytes:
        lines = part.split("\n")
        if len(lines) > 1 and all(lines) and not any(x[0].isspace() or x[-1].isspace() for x in lines):
            # A single line break is a token of its own.
            return self.line_break.join([self[lines[0]], *(self[_NO_SPACE + x] for x in lines[1:])])
        space = " " if self.keeps_space else ""
        if part[:1] == _NO_SPACE:
            part, space = part[1:], ""
        word = part.rstrip(_ENDINGS)
        ending = part[len(word):]
        if not self.keeps_space:
            word = word.lower()
        if not word.isalpha() or not (word.isascii() or max(word) < _BEYOND_LATIN):
            return self.encode_any(space + part)
        ids = self.words.get(space + word)
        if ids is None:
            ids = self.encode_word(space + word)
            if len(word) <= LONGEST_KNOWN:
                self.words[space + word] = ids
        if ending:
            after = self.endings.get(ending) or self.encode_any(ending)
            if len(ending) <= 3:
                self.endings[ending] = after
            ids += after
        return ids

    def __missing__(self, part: str) -> bytes:
        ids = self.encode_part(part)
        if len(part) <= LONGEST_KNOWN:
            self[part] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        for known in (self, self.words):
            if len(known) > KNOWN_WORDS:
                known.clear()
        return [b"".join(map(self.__getitem__, self.parts(text or ""))) for text in texts]


@functools.cache
def word_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """One encoder per process and vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, keeps_space)


def batches_of_text(texts: list[str | None], characters: int = 1 << 20) -> list[tuple[int, int]]:
    """Row ranges of about so many characters, so that few texts are encoded at once."""
    cuts, total = [0], 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= characters:
            cuts.append(i + 1)
            total = 0
    if cuts[-1] < len(texts):
        cuts.append(len(texts))
    return list(zip(cuts[:-1], cuts[1:]))
