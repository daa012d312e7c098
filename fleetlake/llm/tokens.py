"""Token ids of whole texts, encoded one distinct word at a time.

Most words of a corpus are repeats. A text is cut before every run of white
space, where the pre-tokenizers of word- and byte-level BPE files always
break, so each piece has the same ids wherever it stands: it is encoded once
per worker and looked up afterwards. Most new pieces are a Latin word with
some punctuation, and the word alone is often known or goes straight to the
tokenizer's model, which saves three quarters of the time of a full call.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Pieces, and words within them, that a worker remembers, about 250 bytes each. Beyond it, it starts afresh.
REMEMBERED_PIECES = 500_000
REMEMBERED_WORDS = 1_500_000

#: Python counts these as white space and the tokenizers do not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

_pieces = re.compile(r"\s*\S+|\s+").findall


def load_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


#: A Latin word with what may stand around it; an apostrophe would decide how letters are split.
_word = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch

#: Byte-level models write each byte as one character: bytes that print as themselves, the others as U+0100 and so on.
_printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)) - _printed))}

#: Pieces on which the short way must agree with the tokenizer before it is taken.
_PROBES = (" Größe,", "été", "\nWord...", " it", "Aß_", " señor!?", " Ärger")


class PieceIds(dict):
    """Piece of text -> its ids as packed little-endian integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.short = False
        self.words: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts with one of these are encoded whole: added tokens are found before anything is split.
        self.whole = re.compile("|".join(map(re.escape, (*SEPARATORS, *added)))).search
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.spaces = self._encode(" a") != self._encode("a")
        self.short = all(self._encode_word(*_word(piece).groups()) == self._encode(piece) for piece in _PROBES)
        self.clear()

    def _encode(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, space: str, word: str, signs: str) -> bytes:
        """Ids of a Latin word between white space and punctuation, each looked up by itself."""
        before = b""
        if not self.spaces:
            space = ""
        elif space == "\n":
            before, space = self[space], ""
        key = space + (word.lower() if self.lower else word)
        ids = self.words.get(key)
        if ids is None:
            written = key.encode().decode("latin-1").translate(_BYTES)
            ids = self.words[key] = array(self.kind, [token.id for token in self.model.tokenize(written)]).tobytes()
        return before + ids + (self[signs] if signs else b"")

    def __missing__(self, piece: str) -> bytes:
        word = _word(piece) if self.short else None
        ids = self[piece] = self._encode_word(*word.groups()) if word else self._encode(piece)
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text, two or four bytes each (see ``kind``), as the tokenizer itself gives them."""
        if self.whole(text):
            return self._encode(text)
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.__getitem__, _pieces(text)))


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceIds:
    """The worker's encoder, kept from task to task."""
    return PieceIds(tokenizer_json)
