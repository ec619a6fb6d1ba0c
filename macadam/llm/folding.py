"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, that evade word list matching."""

from __future__ import annotations

import re
import sys
import unicodedata

import numpy as np

# Cyrillic and Greek homoglyphs of Latin letters.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВьΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Leetspeak digits and symbols. "1" can mean either "i" or "l", so all three normalize to "i".
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_RUN_PATTERN = re.compile(r"[0-9]+|[@$!]+")
_MAX_LEETSPEAK_CHARS = 3

_SPACE = ord(" ")
_UNSEEN, _DROPPED = 0, 1


class TextNormalizer:
    """Normalizes text, lazily computing and caching each character's replacement."""

    def __init__(self):
        self.folded = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        self.bare = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def fold(self, text: str) -> str:
        """Normalize text to lowercase words separated by single spaces, with a leading and a trailing space.

        Full-width and styled letters, homoglyphs, and leetspeak inside a word map to the letters they imitate.
        Invisible characters are removed. Accents are kept because they distinguish words in many languages.
        """
        decoded = _LEETSPEAK_RUN_PATTERN.sub(
            _decode_leetspeak, f" {unicodedata.normalize('NFKC', text)} "
        )
        code_points = _translate_code_points(decoded, self.folded, _normalize_character)
        code_points = code_points[code_points != _DROPPED]
        is_space = code_points == _SPACE
        return " " + code_points[1:][~(is_space[1:] & is_space[:-1])].tobytes().decode(
            "utf-32-le"
        )

    def without_accents(self, text: str) -> str:
        """Strip accents from text normalized by :meth:`fold`, preserving character offsets."""
        return (
            text
            if text.isascii()
            else _translate_code_points(text, self.bare, _to_base_letter)
            .tobytes()
            .decode("utf-32-le")
        )


def _translate_code_points(
    text: str, lookup_table: np.ndarray, translate_char
) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    translated = lookup_table.take(code_points)
    if translated.min() == _UNSEEN:
        for code_point in set(code_points[translated == _UNSEEN].tolist()):
            lookup_table[code_point] = translate_char(chr(code_point))
        translated = lookup_table.take(code_points)
    return translated


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _DROPPED
    if category[0] not in "LMN":
        return _SPACE
    lower = character.lower()[0]
    letter = _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    return ord("i" if letter == "l" else letter)


def _to_base_letter(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0]
    return _normalize_character(base) if base.isascii() else ord(character)


def _decode_leetspeak(match: re.Match) -> str:
    """Decode a short run of digits next to a letter, or of symbols inside a word. A ``$`` may also start a word."""
    run = match[0]
    prev_char = match.string[match.start() - 1]
    next_char = match.string[match.end()]
    if run.isdigit():
        in_word = prev_char.isalpha() or next_char.isalpha()
    else:
        in_word = next_char.isalnum() and (
            prev_char.isalnum() or run == "$" and next_char.isalpha()
        )
    return (
        run.translate(_LEETSPEAK_TABLE)
        if in_word and len(run) <= _MAX_LEETSPEAK_CHARS
        else run
    )
