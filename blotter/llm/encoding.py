"""Token ids of whole texts, with the ids of every piece of text looked up once.

Both kinds of vocabulary file split a text before merging bytes into tokens, and no
token crosses the place before a space that follows another character. A text is cut
there; a worker keeps the ids of the pieces it has met, so the tokenizer runs only on
new ones. The ids are those that the tokenizer gives for the whole text. A text with a
string that the vocabulary adds as a token of its own is given to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

#: Pieces that a worker remembers; when it has more, it starts again.
_REMEMBERED = 400_000
_WHITE = "\t\n\v\f\r \x85\xa0  -     　"
_PIECES = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
#: White space besides the space and the line break, and what Python alone counts as such.
_RARE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_encoders: dict[str, Encoder] = {}


def _letters(tokenizer: Tokenizer) -> dict[str, str]:
    """How the tokenizer's model spells each Latin letter, and a space before a word.

    Only ``_Pieces`` with letters alone after ``before`` can be spelled with it.
    """
    spelled = {}
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        if len(normal) == 1 and normal.isalpha():
            spelled[letter] = tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]
    spelled[" "] = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
    return spelled


class _Pieces(dict):
    """Ids, as bytes, of pieces that follow ``before``; computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str, ends: dict[str, bytes] | None):
        self.tokenizer, self.before, self.ends = tokenizer, before, ends
        self.letters = _letters(tokenizer)

    def __missing__(self, piece: str) -> bytes:
        if self.ends is not None and piece[-1:] in (".", ",") and piece[-2:-1].isalpha():
            # Letters and marks are split from each other before tokens are formed.
            data = self[piece[:-1]] + self.ends[piece[-1]]
        else:
            text = self.before + piece
            try:
                # A word of plain letters is one piece to the tokenizer too.
                word = "".join([self.letters[letter] for letter in text])
                ids = [token.id for token in self.tokenizer.model.tokenize(word)]
            except KeyError:
                ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            data = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[piece] = data
        return data


class Encoder:
    """A vocabulary file's tokenizer, with memory."""

    def __init__(self, path: str):
        # Many tasks encode at once; threads of the library would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        #: Strings that are one token wherever they stand, such as an end mark.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = _Pieces(self.tokenizer, "", None)
        self.later = _Pieces(self.tokenizer, " ", {mark: self.first[mark] for mark in ".,"})
        self.line_break = self.first["\n"]
        #: Such a vocabulary drops white space, so a piece is the same wherever it stands.
        self.drops_space = not self.first[" "]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in self.whole):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if any(character in text for character in _RARE):
            return self._encode_any(text)
        if self.drops_space:
            return b"".join(map(self.later.__getitem__, text.split()))
        parts = []
        for line in text.split("\n"):
            pieces = line.split(" ")
            if "" in pieces:
                return self._encode_any(text)
            parts.append(
                self.first[pieces[0]] + b"".join(map(self.later.__getitem__, pieces[1:]))
            )
        return self.line_break.join(parts)

    def _encode_any(self, text: str) -> bytes:
        return b"".join(map(self.first.__getitem__, _PIECES.findall(text)))


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
