"""Token ids of whole texts, made by a tokenizer file.

Most words of a text were seen before, so each worker keeps the ids of the
pieces between blanks that it has met. A vocabulary that splits at white space,
as the word-end vocabularies do, gives the same ids for these pieces one by one
as for the whole text.
"""

from __future__ import annotations

import os

KEPT_PIECES, KEPT_BYTES = 500_000, 1 << 26  # about 160 MB at most; when full, the memory starts anew


class Encoder(dict):
    """Maps a piece of text between blanks to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.bytes = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(0x130) if chr(i).isalpha()]
        self.letters = {ord(c): to_bytes.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(c))[0][0]
                        for c in letters}

    def __missing__(self, piece: str) -> bytes:
        plain = max(piece, default="") < "İ"  # letters from there on may change into several signs, and so split elsewhere
        if plain and piece[-1:] in (".", ",") and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        elif plain and piece.isalpha():  # one word needs no splitting
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(piece.translate(self.letters)))
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = b"".join(i.to_bytes(4, "little") for i in found)
        self.bytes += len(piece) + len(ids)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_PIECES or self.bytes > KEPT_BYTES:
            self.clear()
            self.bytes = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
