"""Text normalisation for lexicon matching: fold case, homoglyphs and leetspeak."""

import unicodedata
from functools import cache

import numpy as np

from daybook.llm.batches import sizes_to_offsets

# Cyrillic, Greek and other homoglyphs of Latin letters. "i" and "l" are folded together because
# "1" can represent either.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "lІіӏΙιıł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace.
_SUBSTITUTES = dict(zip("0134578@$!|", "oieastbasii"))

_TABLE_SIZE = 0x20000
_DROPPED, _BREAK, _SPACE = 0, ord("\n"), ord(" ")


@cache
def folding_table() -> np.ndarray:
    """Build a lookup from code point to normalised lower-case character, space or ``_DROPPED``."""
    to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_char(char: str) -> int:
        if unicodedata.category(char) == "Cf" or "\u0300" <= char <= "\u036f":
            return _DROPPED
        if (
            char not in to_latin
            and len(normalised := unicodedata.normalize("NFKC", char)) == 1
        ):
            char = normalised
        lower = char.lower()[0]
        if unicodedata.category(lower)[0] in "LMN" or lower in _SUBSTITUTES:
            return ord(to_latin.get(char) or to_latin.get(lower, lower))
        return _SPACE

    return np.array([fold_char(chr(code)) for code in range(_TABLE_SIZE)], "<u4")


def fold_texts(texts: list[str], table: np.ndarray) -> list[str]:
    """Fold each text into words separated by single spaces, with a leading and trailing space."""
    joined = "".join([f" {text}  " for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    folded = table.take(code_points, mode="clip")
    out_of_range = np.flatnonzero(code_points >= len(table))
    folded[out_of_range] = code_points[out_of_range]
    _replace_substitutes(folded)
    folded[sizes_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = _BREAK

    if not folded.all():
        folded = folded[folded != _DROPPED]
    is_repeated_space = folded == _SPACE
    is_repeated_space &= np.roll(is_repeated_space, 1)
    return folded[~is_repeated_space].tobytes().decode("utf-32-le").split("\n")[:-1]


def _replace_substitutes(folded: np.ndarray) -> None:
    """Replace leetspeak characters within words with their letters, in place.

    Digits are replaced only if their run is adjacent to a letter, so numbers are preserved. Symbols
    are replaced only inside a word ("$" also at its start); elsewhere they are punctuation.
    """
    replacements = np.zeros(128, np.uint8)
    replacements[[ord(c) for c in _SUBSTITUTES]] = [
        ord(c) for c in _SUBSTITUTES.values()
    ]
    pos = np.flatnonzero(replacements.take(folded, mode="clip"))
    is_run_start = np.diff(pos, prepend=-2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    letter_before = (folded[pos[is_run_start] - 1] >= ord("a"))[run_ids]
    letter_after = (folded[pos[np.roll(is_run_start, -1)] + 1] >= ord("a"))[run_ids]

    codes = folded[pos]
    is_digit = (codes >= ord("0")) & (codes <= ord("9"))
    in_word = np.where(
        is_digit,
        letter_before | letter_after,
        letter_after & (letter_before | (codes == ord("$"))),
    )
    folded[pos] = np.where(
        in_word, replacements[codes], np.where(is_digit, codes, _SPACE)
    )
