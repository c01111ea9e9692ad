"""Multi-pattern matching for text with potentially obfuscated spelling.

Texts and terms are folded to plain lowercase words, separated and surrounded by single spaces.
A term with a space at both ends therefore matches a whole word or phrase, while a term without
the trailing space matches a stem.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick

# Placeholder for the digit 1, which can mean "i" or "l". No other uppercase letter survives folding.
STROKE = "I"

# Map Cyrillic, Greek and rare Latin letters to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнопрстухьѕіјһӏԁԝ", "abekmhonpctyxbsijhldw")),
    **dict(zip("αβγεηικνορτυχω", "abyenikvoptuxw")),
    **dict(zip("øıłɑɡ", "oilag")),
}
# Greek letters whose uppercase and lowercase forms resemble different ASCII letters.
_UPPERCASE_HOMOGLYPHS = str.maketrans("ΖΗΜΝΥ", "zhmny")
# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("023456789@$!", "ozeasgtbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code: int) -> str:
        normalized = (
            unicodedata.normalize("NFKD", chr(code))
            .translate(_UPPERCASE_HOMOGLYPHS)
            .casefold()
        )
        self[code] = "".join(map(_fold_character, normalized))
        return self[code]


def fold(texts: Sequence[str], digit_one_replacement: str = "i") -> list[str]:
    """Normalize case, homoglyphs and leetspeak; strip accents, invisible characters and punctuation.

    Digits and symbols are decoded only when adjacent to a letter, so standalone numbers are
    preserved. When decoded, the digit 1 becomes ``digit_one_replacement``.
    """
    table = _LazyFoldingTable()
    decode = partial(
        _decode_leetspeak, _LEETSPEAK_TABLE | {ord("1"): digit_one_replacement}
    )
    decoded_texts = (
        _LEETSPEAK_PATTERN.sub(decode, text.translate(table)) for text in texts
    )
    return [" ".join(["", *text.split(), ""]) for text in decoded_texts]


class Matcher:
    """An Aho-Corasick matcher for folded ``terms``, with an allowlist of ``exceptions``.

    A ``STROKE`` in the text matches both "i" and "l". The automaton treats all three as equivalent,
    so each candidate match is then verified character by character.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        phrases_by_skeleton: dict[str, dict[str, int | None]] = defaultdict(dict)
        for phrase in exceptions:
            phrases_by_skeleton[_to_skeleton(phrase)][phrase] = None
        for term_index, term in enumerate(terms):
            phrases_by_skeleton[_to_skeleton(term)].setdefault(term, term_index)
        self._automaton = ahocorasick.Automaton()
        for skeleton, phrases in phrases_by_skeleton.items():
            self._automaton.add_word(skeleton, phrases)
        self._automaton.make_automaton()

    def find(self, folded: str) -> list[int]:
        """Return the term index of each match not contained in a longer term or exception match."""
        term_indices, max_end = [], -1
        for _, negated_end, term_index in sorted(self._matches(folded)):
            if -negated_end > max_end:
                max_end = -negated_end
                term_indices.append(term_index)
        return [term_index for term_index in term_indices if term_index is not None]

    def _matches(self, folded: str) -> Iterator[tuple[int, int, int | None]]:
        for end_index, phrases in (
            self._automaton.iter(_to_skeleton(folded)) if self._automaton else ()
        ):
            for phrase, term_index in phrases.items():
                start = end_index + 1 - len(phrase)
                if all(
                    actual in (expected, STROKE)
                    for actual, expected in zip(folded[start : end_index + 1], phrase)
                ):
                    yield start, -end_index, term_index
                    break


def _to_skeleton(folded: str) -> str:
    return folded.replace("l", "i").replace(STROKE, "i")


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in _INVISIBLE_CATEGORIES:
        return ""
    if category[0] in "LMN" or character in "@$!":
        return _HOMOGLYPHS.get(character, character)
    return " "


def _decode_leetspeak(substitutes: dict, match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    symbols = (
        match[0] if follows_letter and precedes_letter else match[0].replace("!", " ")
    )
    return (
        symbols.translate(substitutes) if follows_letter or precedes_letter else symbols
    )
