"""Regexes for personal data: strict patterns for definite matches, and loose patterns for candidate generation."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "national_id",
    "secret",
    "address",
    "person",
)


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_PATTERN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Name prefixes and street types in English, German, French and Spanish.
_TITLE = r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Herrn?|Frau|Monsieur|Madame|Señora?|[Nn]ame(?::| ist?)) "
_ENGLISH_STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)"
_GERMAN_STREET = r"(?i:straße|strasse|str\.|weg|platz|gasse|allee)"
_FRENCH_STREET = "(?i:rue|avenue|boulevard|chemin|impasse)"
_SPANISH_STREET = "(?:[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo)"

# Keywords for passwords, in the same languages, and for other secrets.
_PASSWORD_NAME = "pass(?:word|wd|phrase|code|wort)|pwd|kennwort|mot de passe|contraseña"
_SECRET_NAME = f"(?i:{_PASSWORD_NAME}|secret|token|key|credentials?)"

# Text that fails this prefilter cannot match any strict or loose pattern.
PREFILTER_PATTERN = rf"[0-9@+/=]|[\[( ](?:at[\])]|AT[\]) ])|{_TITLE}\p{{Lu}}|{_SECRET_NAME}|eyJ|[A-Fa-f]::?[A-Fa-f]"

# Every repetition is bounded or never retried, so search time is linear in the text length.
_ASSIGNMENT_OPERATOR = (
    r"""["']?(?: {0,40}(?::=|=>|[:=]) {0,40}| (?:is|ist|est|es|lautet):? )["']?"""
)
_ASSIGNED_VALUE = (
    r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')[^'\n]++(?=')|[^\s"']*[^\s"',;.)]"""
)
_KEY_BLOCK = (
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
)
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| AT | @ )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"
# A phone number must have at least five digits.
_DIALLING_CODES = r"(?<![0-9+])(?=[0-9(+])(?=(?:[ ()+./-]{0,2}[0-9]){5})(?:\+[0-9]{1,3} ?)?(?:\([0-9]{1,5}\) ?)?"
_LEADING_DIALLING_CODE = r"(?:\+[0-9]{1,3}|\(0[0-9]{1,4}\)|0(?<![0-9]0)[0-9]{1,4})"
_NAME = "[A-ZÀ-ÖØ-Þ](?:['’-]?[A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ]){1,30}"
_STREET_NAME = rf"(?:(?:de la|de los|del|des|de|du) )?{_NAME}(?: {_NAME}){{0,2}}"
_LEADING_HOUSE_NUMBER = r"[0-9](?<![\w.,-][0-9])[0-9]{0,4}[A-Za-z]?"
_TRAILING_HOUSE_NUMBER = r"[0-9]{1,4}[a-z]?\b(?![.,-][0-9])"
# If a pattern has a group named "value", the candidate span covers only that group.
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            r"(?<![\w.%+'-])\w[\w.%+'-]{0,63}+@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}",
        ),
        (
            "email",
            rf"(?<![\w.%+-])\w[\w.%+-]{{0,63}}+{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}",
        ),
        ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,4}){3}"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}"),
        ("card", r"(?<![0-9])[0-9]{12,19}(?![0-9])"),
        (
            "card",
            r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        ),
        (
            "phone",
            r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        ),
        ("phone", _DIALLING_CODES + r"[0-9]{1,11}+(?:[ ./-][0-9]{2,8}+(?![0-9])){0,4}"),
        # A phone number followed by another number may end after any of its digit groups.
        *(
            (
                "phone",
                rf"{_LEADING_DIALLING_CODE}(?:[ ./-][0-9]{{1,8}}+){{{n_groups}}}(?= [0-9])",
            )
            for n_groups in range(1, 6)
        ),
        (
            "iban",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
        ("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        (
            "secret",
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![\w-])(?:==?+(?![\w\"']))?",
        ),
        # Base64, a JWT, a PEM private key, a value assigned to a secret keyword, and a password in a URL.
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z0-9]*+[+/=])[A-Za-z0-9+/]{20,}+={0,2}+(?![\w-])",
        ),
        ("secret", r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}+(?:\.{1,2}[A-Za-z0-9_-]++){1,4}"),
        (
            "secret",
            rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY(?: BLOCK)?-----(?:{_KEY_BLOCK})",
        ),
        (
            "secret",
            rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}(?P<value>{_ASSIGNED_VALUE})",
        ),
        ("secret", r"://[^\s/:@]*+:(?P<value>[^\s/@]++)@"),
        (
            "address",
            rf"{_LEADING_HOUSE_NUMBER}(?:(?: {_NAME}){{1,3}} {_ENGLISH_STREET}|,? {_FRENCH_STREET} {_STREET_NAME})\b",
        ),
        (
            "address",
            rf"\b(?:{_NAME}[ -]?{_GERMAN_STREET}|{_SPANISH_STREET} {_STREET_NAME},?) {_TRAILING_HOUSE_NUMBER}",
        ),
        (
            "person",
            rf"(?:{_TITLE}){{1,3}}+(?P<value>{_NAME}(?: [A-Z]\.| de| van| von)?(?: {_NAME}){{1,2}})\b",
        ),
    )
)

# Cue words for each kind in English, German, French and Spanish, followed by cue words for non-personal values.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "apikey",
        "passwort",
        "authorization",
    ),
    "address": (
        "address",
        "lives",
        "home",
        "deliver",
        "anschrift",
        "wohnt",
        "domicile",
        "dirección",
    ),
    "person": ("my", "her", "his", "full", "customer", "patient", "mein"),
    "thing": (
        "file",
        "product",
        "company",
        "brand",
        "project",
        "font",
        "server",
        "place",
    ),
    "product": (
        "order",
        "invoice",
        "tracking",
        "isbn",
        "serial",
        "sku",
        "part",
        "ticket",
        "ref",
        "item",
        "id",
    ),
    "software": ("version", "v", "build", "release", "section", "chapter", "firmware"),
    "digest": ("commit", "sha", "md", "checksum", "hash", "digest", "revision"),
}
_CUE_TO_KIND_INDICES = {
    cue: [index for index, kind_cues in enumerate(CUES.values()) if cue in kind_cues]
    for cues in CUES.values()
    for cue in cues
}
_CUE_WINDOW_WORDS = 4
_CONTEXT_CHARS = 40
_LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")
_DIGIT_RUN_PATTERN = re.compile("[0-9]+")
_NUMBER_RUN_PATTERN = re.compile("[0-9 ()+./-]*")
_PASSWORD_PREFIX_PATTERN = re.compile(rf"(?i:{_PASSWORD_NAME}){_ASSIGNMENT_OPERATOR}\Z")
# A masked value, variable, placeholder or function call in place of a secret.
_PLACEHOLDER_PATTERN = re.compile(
    r"[*xX.#]++|\$[A-Z_]++|[$%]?[<{\[(].*|[A-Za-z_.]++[(\[](?:[A-Za-z_.]++]?)?",
    re.DOTALL,
)
_MAX_IBAN_LENGTH = 42
_YEAR_PATTERN = re.compile("(?<![0-9])(?:1[89]|20)[0-9]{2}(?![0-9])")


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost strict pattern matches that pass validation. Spans of different kinds may overlap."""
    # Scan backwards from the @ for the local part: a forward search is quadratic on long runs of letters.
    min_start = 0
    for match in _AT_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = match.start() + 1
        if match[1] and start < match.start():
            min_start = match.end()
            yield Span("email", start, match.end())
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _has_valid_octets),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def generate_candidates(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Yield every span that matches a loose pattern, regardless of length, with its format and context features."""
    for pattern_index, (kind, pattern) in enumerate(_CANDIDATE_PATTERNS):
        group, one_hot = pattern.groupindex.get("value", 0), [
            pattern_index == i for i in range(len(_CANDIDATE_PATTERNS))
        ]
        for match in (
            _find_overlapping_matches(pattern, text)
            if kind == "card"
            else pattern.finditer(text)
        ):
            span = Span(kind, *match.span(group))
            yield span, one_hot + [
                min(value, 63)
                for value in (
                    *_extract_format_features(match[group]),
                    *_extract_context_features(text, span),
                )
            ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    normalized = re.sub("[^0-9A-Z]", "", value)
    return (
        int(
            "0"
            + "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
    )


def _find_overlapping_matches(
    pattern: re.Pattern[str], text: str
) -> Iterator[re.Match[str]]:
    """Yield matches at every start position, since a number may begin at any group in a sequence of digit groups."""
    position = 0
    while match := pattern.search(text, position):
        yield match
        position = match.start() + 1


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_RUN_PATTERN.findall(value))


def _has_valid_octets(value: str) -> bool:
    return all(
        int("0" + octet.lstrip("0")[:4]) <= 255
        for octet in _DIGIT_RUN_PATTERN.findall(value)
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _extract_format_features(value: str) -> tuple[int, ...]:
    group_lengths = [len(run) for run in _DIGIT_RUN_PATTERN.findall(value)] or [0]
    return (
        len(value),
        len(set(value)),
        sum(map(str.isalpha, value)),
        sum(map(str.isupper, value)),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        len(_YEAR_PATTERN.findall(value)),
        *(
            value.count(separator)
            for separator in (" ", ".", "-", "/", ":", "::", "(", "_")
        ),
        value.startswith("+"),
        value.lstrip("(").startswith("0"),
        value[-1].isalpha(),
        _is_card(value),
        _is_phone(value),
        _has_valid_octets(value),
        value[0].isupper()
        and len(value) <= _MAX_IBAN_LENGTH
        and iban_remainder(value) == 1,
        value.isalpha(),
        len(value) - sum(map(str.isalnum, value)),
        bool(_PLACEHOLDER_PATTERN.fullmatch(value)),
    )


def _extract_context_features(text: str, span: Span) -> tuple[int, ...]:
    """Return the proximity of each kind of preceding cue word, and features of the text on either side of the span."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words = _LETTER_RUN_PATTERN.findall(before.lower())[-_CUE_WINDOW_WORDS:]
    cue_proximity = [0] * len(CUES)
    for proximity, word in enumerate(words, _CUE_WINDOW_WORDS - len(words) + 1):
        for kind_index in _CUE_TO_KIND_INDICES.get(word, ()):
            cue_proximity[kind_index] = proximity
    return (
        *cue_proximity,
        cue_proximity[KINDS.index(span.kind)],
        max(cue_proximity[len(KINDS) :]),
        _is_partial_token(before[::-1]),
        _is_partial_token(after),
        before.endswith(("$", "€", "£", "#")),
        before.endswith(('"', "'")),
        bool(_PASSWORD_PREFIX_PATTERN.search(before)),
        *_extract_neighbour_features(
            _NUMBER_RUN_PATTERN.match(before[::-1])[0][::-1],
            _NUMBER_RUN_PATTERN.match(after)[0],
        ),
    )


def _extract_neighbour_features(before: str, after: str) -> tuple[int, ...]:
    """Return features of the numbers adjacent to a span: digit group counts and resemblance to personal data."""
    adjacent_runs = [run for run in (before, after) if _DIGIT_RUN_PATTERN.search(run)]
    group_lengths = [
        len(group) for group in _DIGIT_RUN_PATTERN.findall(" ".join(adjacent_runs))
    ]
    has_punctuation = any(char in run for run in adjacent_runs for char in "(+./-")
    has_card = any(
        len(digits) > 14 and passes_luhn(digits)
        for digits in (_extract_digits(before)[-16:], _extract_digits(after)[:16])
    )
    return (
        len(_DIGIT_RUN_PATTERN.findall(before)),
        len(_DIGIT_RUN_PATTERN.findall(after)),
        max(group_lengths, default=0),
        "+" in before,
        0 if has_punctuation or has_card else len(group_lengths),
    )


def _is_partial_token(context: str) -> bool:
    """Return whether a span is part of a longer word, number or path. ``context`` reads outwards from the span."""
    return context[:1].isalnum() or (
        context.startswith((".", "-", "/", ",")) and context[1:2].isalnum()
    )
