"""Texts cut into pieces that a word-level BPE tokenizer encodes one by one.

The tokenizer drops white space and never joins characters across it, so the
tokens of a text are those of its pieces between ASCII white space. Pieces
repeat a lot; what is known of one is kept for the next text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from tokenizers import Tokenizer

#: Pieces remembered by one Python process before it starts afresh.
REMEMBERED = 1_000_000
#: Longer pieces are not remembered.
_LONGEST = 64

# str.split() also cuts at these characters, which the tokenizer encodes.
_NOT_SPACE = re.compile("[\x1c-\x1f]")

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def split_pieces(text: str) -> list[str]:
    """The text's pieces between white space."""
    if _NOT_SPACE.search(text):
        return [p for p in re.split("[ \t\n\r\v\f]+", text) if p]
    return text.split()


class Remembered(dict):
    """What ``find`` returns for a piece, kept for pieces of usual length."""

    def __init__(self, find: Callable[[str], object], most: int = REMEMBERED):
        super().__init__()
        self._find, self._most = find, most

    def __missing__(self, piece: str):
        found = self._find(piece)
        if len(piece) <= _LONGEST:
            if len(self) >= self._most:
                self.clear()
            self[piece] = found
        return found


_LOADED: dict[str, Tokenizer] = {}


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, loaded once in each Python process."""
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _LOADED[path] = Tokenizer.from_file(path)
        _LOADED[path].no_truncation()
        _LOADED[path].no_padding()
    return _LOADED[path]


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


_SYMBOLS = _byte_symbols()


def special_texts(tokenizer: Tokenizer) -> re.Pattern[str]:
    """Finds texts that the tokenizer takes as one special token wherever they stand."""
    tokens = tokenizer.get_added_tokens_decoder().values()
    return re.compile("|".join(re.escape(token.content) for token in tokens) or "(?!)")


# How the tokenizer splits lower-case Latin-1 text: short forms, letters, single digits,
# and anything else but white space.
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9¹²³¼-¾"
_LATIN_WORD = re.compile(
    f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^ \\t\\n\\r\\v\\f{_LETTERS}{_DIGITS}]+"
)
_BEYOND_LATIN = re.compile("[\x85\xa0\u0100-\U0010ffff]")


def latin_words(text: str) -> list[str] | None:
    """The words that a Latin-1 text without special texts is encoded as; None for other texts."""
    return None if _BEYOND_LATIN.search(text) else _LATIN_WORD.findall(text.lower())


def in_symbols(word: str) -> str:
    """A word with each of its bytes written as the symbol that stands for it."""
    if word.isascii() and word.isprintable():
        return word
    return word.encode().decode("latin-1").translate(_SYMBOLS)


def split_words(tokenizer: Tokenizer, piece: str) -> list[str]:
    """The words, in byte symbols, that a piece without special texts is encoded as."""
    words = latin_words(piece)
    if words is not None:
        return words if piece.isascii() and piece.isprintable() else [in_symbols(word) for word in words]
    text = tokenizer.normalizer.normalize_str(piece)
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
