"""Fast encoding of whole texts with a public tokenizer file.

The tokenizers in use never form a token across a single space or line feed
that stands between two other characters: a space goes to the word after it, a
line feed stands alone.  So a text is cut there, and each distinct piece is
encoded once and then looked up.  A text whose white space comes in longer
runs, or at its ends, goes to the tokenizer whole, and so does one that may
spell a special token.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa

# Distinct pieces remembered in each Python process; later ones are encoded each time.
MAX_PIECES = 600_000

# Marks that often end a word.  After a letter they start a token of their own.
CLOSING_MARKS = ",.;:!?|$%&*#)"

# Byte-level vocabularies spell visible Latin-1 bytes as themselves and all others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLING = {b: b for b in _VISIBLE} | {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


class TextEncoder(dict):
    """Maps a piece of text to the bytes of its token ids, and whole texts to arrays of ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model
        self.caseless = self.whole("ABC") == self.whole("abc")
        self.marks: dict[str, bytes] = {}
        self.lead = None
        for lead in ("Ġ", ""):
            if all(self._word(lead, x) == self.whole(" " + x) for x in ("house", "trocadero", "été", "qzxv")):
                self.lead = lead

    def whole(self, text: str) -> bytes:
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, lead: str, word: str) -> bytes:
        """Ids of one word of letters, straight from the model's merges."""
        spelt = lead + (word if word.isascii() else word.encode().decode("latin-1").translate(_SPELLING))
        return array(self.dtype.char, [x.id for x in self.model.tokenize(spelt)]).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        """Ids of a piece that follows other text; None if it can't be encoded alone."""
        word = piece.rstrip(CLOSING_MARKS)
        if word != piece and word[-1:].lower().isalpha():  # in lower case, some letters end in a mark of their own
            marks = piece[len(word):]
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks)
            ids = None if self[word] is None else self[word] + self.marks[marks]
        elif self.caseless and piece.isascii() and piece.lower() != piece:
            ids = self[piece.lower()]
        elif self.lead is not None and piece.isalpha() and (piece.isascii() or max(piece) < "\u0100"):
            ids = self._word(self.lead, piece.lower() if self.caseless else piece)
        else:
            bare = piece.removeprefix("\n")
            alone = bare and not bare[0].isspace() and not bare[-1].isspace()
            ids = self.whole(piece if len(bare) < len(piece) else " " + piece) if alone else None
        if len(self) < MAX_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.replace("\n", " \n").split(" ")
        if "<|" not in text and first and not first[0].isspace() and not first[-1].isspace():
            try:
                return np.frombuffer(self.whole(first) + b"".join(map(self.__getitem__, rest)), self.dtype)
            except TypeError:  # a piece without ids of its own
                pass
        return np.frombuffer(self.whole(text), self.dtype)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once in each process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def texts_of(column: pa.Array) -> list[str]:
    return column.fill_null("").to_pylist()
