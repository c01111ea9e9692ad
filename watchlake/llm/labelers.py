"""PII candidate span extraction and the weak labelers that vote on each span."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4

# Small gazetteers of common names, street words, mail hosts and number prefixes.
GIVEN_NAMES = frozenset(
    "ahmed alice ana anna antonio carlos carmen charles daniel david elizabeth emma fatima hans "
    "james jane jean jennifer john jose juan julia laura linda lucas luis maria marie mary michael "
    "mohammed olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas "
    "wei william yuki".split()
)
FAMILY_NAMES = frozenset(
    "ali anderson bernard brown chen davis doe dubois fernandez fischer garcia gonzalez johnson "
    "jones khan kim kumar lee li lopez martin martinez meyer miller müller nguyen patel petit "
    "rodriguez rossi sato schmidt schneider silva singh smith taylor wang weber williams "
    "wilson".split()
)
IMPERSONAL_WORDS = frozenset(
    "and city college company county general inc institute license ltd national new north of "
    "public south states street the this united university".split()
)
STREET_WORDS = frozenset(
    "ave avenida avenue blvd boulevard calle court drive lane place rd road rue square st strasse "
    "straße street way".split()
)
MAIL_HOSTS = frozenset("aol gmail gmx hotmail icloud mail outlook proton yahoo".split())
COUNTRY_CODES = frozenset("at be ch de dk es fi fr gb ie it nl no pl pt se".split())
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_EMAIL_AFTER_GAP = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_SMALL = "[a-zß-öø-ÿ]"
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
# The first digit of a number. Placing the lookbehind after it lets the regex engine skip ahead.
_FIRST_DIGIT = r"[0-9](?<![\w./-].)"
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")


class Candidate(NamedTuple):
    """A candidate span with its text, lowercased words and surrounding context words."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]


class EntityType(NamedTuple):
    """Candidate extraction and labeling rules for one entity type.

    ``form`` and ``gazetteer`` are labeling functions. ``cues`` and ``doubts`` are positive and
    negative context keywords, matched against the words before a span.
    """

    find: Callable[[str], Iterator[re.Match]]
    form: Callable[[str], int]
    gazetteer: Callable[[Candidate], int]
    cues: str
    doubts: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost matches of each entity type. Matches of the same type do not overlap."""
    for type_name in ENTITY_TYPES if _DIGIT.search(text) else _TYPES_WITHOUT_DIGITS:
        for match in ENTITY_TYPES[type_name].find(text):
            start, end = match.span()
            words_before = _extract_words(
                text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            )[-_CONTEXT_WORDS:]
            words_after = _extract_words(text[end : end + _CONTEXT_CHARACTERS])[
                :_CONTEXT_WORDS
            ]
            yield Candidate(
                type_name,
                start,
                end,
                match[0],
                _extract_words(match[0]),
                words_before,
                words_after,
            )


def votes(candidate: Candidate) -> list[int]:
    """Return the votes of the regex, gazetteer and context labelers."""
    entity_type = ENTITY_TYPES[candidate.kind]
    words_before = set(candidate.before)
    has_cue, has_negative_cue = (
        not words_before.isdisjoint(cues.split())
        for cues in (entity_type.cues, entity_type.doubts)
    )
    return [
        entity_type.form(candidate.text),
        entity_type.gazetteer(candidate),
        has_cue - has_negative_cue,
    ]


def _extract_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _vote_yes_or_no(holds: object) -> int:
    return YES if holds else NO


def _vote_yes_or_abstain(holds: object) -> int:
    return YES if holds else ABSTAIN


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield the same matches as ``finditer``, avoiding quadratic time on long runs of letters."""
    position = 0
    while text.find("@", position) >= 0:
        match = _EMAIL.match(text, position) or _EMAIL_AFTER_GAP.search(text, position)
        if not match:
            return
        yield match
        position = match.end()


def _label_ip_format(text: str) -> int:
    return _vote_yes_or_no(
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))
    )


def _label_card_format(text: str) -> int:
    """Vote YES for 13 to 19 digits with a valid Luhn checksum, and NO otherwise."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return _vote_yes_or_no(13 <= len(digits) <= 19 and checksum % 10 == 0)


def _label_iban_format(text: str) -> int:
    compact = text.replace(" ", "")
    return _vote_yes_or_no(
        int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _label_date_format(text: str) -> int:
    """Vote NO for implausible dates. Otherwise abstain, since a valid date may not be PII."""
    smallest, middle, year = sorted(map(int, re.findall("[0-9]+", text)))
    return (
        ABSTAIN if 1 <= smallest <= 12 and middle <= 31 and 1900 <= year < 2100 else NO
    )


def _name_gazetteer(candidate: Candidate) -> int:
    if not IMPERSONAL_WORDS.isdisjoint(candidate.words):
        return NO
    return _vote_yes_or_abstain(
        GIVEN_NAMES & set(candidate.words[:-1]) or candidate.words[-1] in FAMILY_NAMES
    )


def _make_gazetteer(words: frozenset[str]) -> Callable[[Candidate], int]:
    return lambda candidate: _vote_yes_or_abstain(words.intersection(candidate.words))


def _matches(pattern: str) -> Callable[[str], Iterator[re.Match]]:
    return re.compile(pattern).finditer


_EMPTY_GAZETTEER = _make_gazetteer(frozenset())
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_CODE_NEGATIVE_CUES = "build invoice isbn item order part release serial sku version"

ENTITY_TYPES = {
    "email": EntityType(
        _find_emails,
        _vote_yes_or_no,
        _make_gazetteer(MAIL_HOSTS),
        "contact email mail write",
        "",
    ),
    "ip": EntityType(
        _matches(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _label_ip_format,
        _EMPTY_GAZETTEER,
        "address client host ip login",
        _CODE_NEGATIVE_CUES,
    ),
    "card": EntityType(
        _matches(r"[0-9](?:[\x20-]?[0-9]){8,}+"),
        _label_card_format,
        lambda candidate: _vote_yes_or_abstain(
            len(candidate.text) >= 13 and candidate.text.startswith(CARD_PREFIXES)
        ),
        "amex card carte credit karte mastercard tarjeta visa",
        _CODE_NEGATIVE_CUES,
    ),
    "phone": EntityType(
        _matches(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: _vote_yes_or_no(9 <= len(_extract_digits(text)) <= 15),
        _EMPTY_GAZETTEER,
        _PHONE_CUES,
        _CODE_NEGATIVE_CUES,
    ),
    "local_phone": EntityType(
        _matches(
            r"[(0-9](?<![\w(.-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![.-]?\w)"
        ),
        lambda text: _vote_yes_or_abstain(
            re.match(r"\([2-9][0-9]{2}\) [2-9]|[2-9][0-9]{2}[.-][2-9]", text)
        ),
        _EMPTY_GAZETTEER,
        _PHONE_CUES,
        _CODE_NEGATIVE_CUES,
    ),
    "national_id": EntityType(
        _matches(_FIRST_DIGIT + r"[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?\w)"),
        lambda text: _vote_yes_or_no(not re.search("^000|^666|^9|-00-|-0000", text)),
        _EMPTY_GAZETTEER,
        "security social ssn taxpayer",
        _CODE_NEGATIVE_CUES,
    ),
    "iban": EntityType(
        _matches(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _label_iban_format,
        lambda candidate: _vote_yes_or_abstain(candidate.words[0] in COUNTRY_CODES),
        "account bank compte cuenta iban konto",
        _CODE_NEGATIVE_CUES,
    ),
    "birth_date": EntityType(
        _matches(
            _FIRST_DIGIT
            + r"(?:[0-9]{3}(?:-[0-9]{2}){2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
        _label_date_format,
        _EMPTY_GAZETTEER,
        "birth birthday born dob geboren nacida nacido né née",
        "due posted published released since until updated",
    ),
    "address": EntityType(
        _matches(_FIRST_DIGIT + rf"[0-9]{{0,4}}(?: {_CAPITAL}{_SMALL}++){{2,3}}"),
        lambda text: ABSTAIN,
        lambda candidate: _vote_yes_or_no(STREET_WORDS.intersection(candidate.words)),
        "address adresse deliver dirección live lives resides ship",
        "chapter figure page table top",
    ),
    "name": EntityType(
        _matches(
            rf"{_CAPITAL}(?<!\w.){_SMALL}++(?: [A-Z]\.)?(?: {_CAPITAL}{_SMALL}++){{1,2}}\b"
        ),
        lambda text: (
            NO
            if len(set(text.split())) == 1
            else _vote_yes_or_abstain(re.search(r" [A-Z]\. ", text))
        ),
        _name_gazetteer,
        "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
        "",
    ),
}
# Well-formed matches of these types count as PII regardless of the other labelers' votes.
HIGH_CONFIDENCE_TYPES = ("email", "ip", "card", "phone")
_TYPES_WITHOUT_DIGITS = ("email", "name")
