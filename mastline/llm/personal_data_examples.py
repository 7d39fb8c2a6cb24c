"""Synthetic training examples for use when no annotated text is available.

All values are randomly generated. Besides personal data, the examples contain hard negatives: dates, prices,
versions, order numbers and digests.
"""

from __future__ import annotations

import string
from random import Random

from mastline.llm.personal_data_patterns import CUES, Span, iban_remainder, passes_luhn

Example = tuple[str, list[Span]]

# Template placeholders that expand to one random character from the given alphabet.
# In addition, "~" expands to a word, "W" to a capitalized word, "^" to a number up to 255 and "Y" to a year.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "X": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}

# Formats that are personal data regardless of context.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~##@~#.~.org",
        "~é.~@~.fr",
        "~ [at] ~ [dot] com",
        "~.~(at)~.de",
        "~ AT ~ DOT net",
    ),
    "ip": (
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "XXXX:XXX:XXXX:X:XXXX:XXXX:XXX:XXXX",
        "2001:XXX::XXXX:XXXX",
        "2XXX:XXX::X",
    ),
    "card": (
        "################",
        "4###############",
        "#### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "+N# N## #######",
        "+N# N ## ## ## ##",
        "0N## ######",
        "0N# #### ####",
        "0N ## ## ## ##",
        "(0N#) #######",
        "0N##/#######",
    ),
    "iban": (
        "DE00##################",
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
    ),
    "national_id": ("###-##-####",),
    "secret": ("sk_live_#" + "*" * 23, "ghp_#" + "*" * 35),
    "address": (
        "N## W Street",
        "1N00 W W Ave",
        "N W Road",
        "N# rue de la W",
        "Wstraße N#",
        "W Str. Na",
        "Calle W, N",
    ),
}

# Formats that are personal data only when preceded by a cue word.
_CUED_TEMPLATES = {
    "card": ("###############", "#############"),
    "phone": ("N##N######", "N## N## ####", "N##-####", "0N########", "N## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("X" * 32, "X" * 40, "H" * 40, "X" * 64, "#" + "*" * 23, "#" + "*" * 39),
    "address": ("Y W Street", "Y W W Road"),
}

# Formats that are never personal data, followed by formats that are negatives after a non-personal cue word.
_NEGATIVE_TEMPLATES = (
    "Y-0N-1#",
    "1#.0N.Y",
    "0N/1#/Y",
    "Y-0N-2# 1#:3#:0#",
    "1#:2#:4#",
    "1#:2#:4#:###",
    "0#:1#:3#:2#",
    "~/~/~/~/v#",
    "Y/1#/2#/W/~/W",
    "Y-Y",
    "Y Y Y Y",
    "N##-N##",
    "N ### ###",
    "N#.###.###",
    "N.###.N##.N##",
    "$N#####",
    "N###.##",
    "#.################",
    "N#.######",
    "N#####",
    "1#########",
    "1############",
    "## ## ## ## ## ##",
    "978-#-###-#####-#",
    "#.#.#.#.##.#",
    "#.##.#",
    "1#.#.N###.##",
    "~@#.#.#",
    "~@~",
    "XXXXXXXX-XXXX-4XXX-XXXX-XXXXXXXXXXXX",
    "~-~-~-~-Y",
    "~_~_~_~#",
)
_CUED_NEGATIVE_TEMPLATES = {
    "product": (
        "N##N######",
        "################",
        "#############",
        "############",
        "###-##-####",
        "#########",
    ),
    "software": ("#.#.#.#", "#.##.#.^", "Y.#.##"),
    "digest": ("X" * 32, "X" * 40, "X" * 64),
}

# Field names for passwords and keys, value templates for each, and non-secret values that can follow either.
_PASSWORD_NAMES = (
    "password",
    "Password",
    "db_password",
    "PASSWD",
    "pwd",
    "passphrase",
    "Kennwort",
    "contraseña",
)
_KEY_NAMES = (
    "token",
    "api_key",
    "accessToken",
    "SECRET_KEY",
    "client_secret",
    "key",
    "secret",
)
_PASSWORD_TEMPLATES = (
    "~N!W",
    "W##",
    "~#",
    "W@Y",
    "~_~#!",
    "********",
    "N#####",
    "~-~-~",
    "W$~%#",
    "W~!",
    "**#*",
)
_KEY_TEMPLATES = (
    "#" + "*" * 11,
    "X" * 15 + "#",
    "*" * 12 + "/#" + "*" * 7 + "/" + "*" * 18,
    "*" * 20 + "+#" + "*" * 21 + "=",
)
_NON_SECRET_TEMPLATES = (
    "${API_PASS}",
    "$DB_PASS",
    "<~>",
    "{~}",
    "xxxxxxxx",
    "[REDACTED]",
    "get_~()",
    "~.~(~)",
    "~[~]",
)
_PLAIN_WORD_TEMPLATES = ("~", "~", "W", "null", "N#", "~_~", "~.~")
_ASSIGNMENT_FORMATS = ("{} = {}", "{}={}", "{}: {}", '"{}": {}', "{} is {}", "{} => {}")

_CUE_FORMATS = (
    "{} {}",
    "{}: {}",
    "{} is {}",
    '{} = "{}"',
    "{}={}",
    "{} number {}",
    "{} me at {}",
)
_FULL_NAME_TEMPLATES = ("W W", "W W", "W W W", "W-W W", "W J. W", "W von W", "W O'W")
_TITLES = (
    "Mr",
    "Mrs.",
    "Ms",
    "Dr.",
    "Prof. Dr.",
    "Herr",
    "Frau",
    "Madame",
    "Sra.",
    "Name:",
)
_EXPIRY_DATE_TEMPLATES = ("", "", " 0N/2#", " 1#/2# ###", " 0N/202#")
_SEPARATORS = (" ", " ", " ", ". ", ", ", ".\n", "! ", ") ", "; ", " | ")


def generate_synthetic_examples(count: int = 6000, seed: int = 0) -> list[Example]:
    """Generate sentences and table rows, each annotated with its personal data spans."""
    random = Random(seed)
    generators = (
        _generate_sentence,
        _generate_positive_row,
        _generate_negative_row,
        _generate_name_example,
        _generate_credential_example,
    )
    return [
        generate(random)
        for generate in random.choices(generators, (16, 3, 3, 2, 5), k=count)
    ]


def _generate_sentence(random: Random) -> Example:
    """Generate a sentence with one or two values surrounded by filler words."""
    text, spans = _generate_filler(random, 0), []
    for _ in range(random.choice((1, 1, 2))):
        kind, cue, value = _sample_value(random)
        phrase = (
            random.choice(_CUE_FORMATS).format(random.choice((cue, cue.title())), value)
            if cue
            else value
        )
        if kind:
            start = len(text) + phrase.rindex(value)
            spans.append(Span(kind, start, start + len(value)))
        if kind == "card":
            phrase += _fill_template(random.choice(_EXPIRY_DATE_TEMPLATES), random)
        text += (
            phrase
            + random.choice(_SEPARATORS)
            + _generate_filler(random, 4 if cue else 0)
        )
    return text, spans


def _generate_name_example(random: Random) -> Example:
    """Generate a name preceded by a title, or by a cue that identifies it as a person's or a thing's name."""
    entity_type = random.choice((None, "person", "thing"))
    prefix = (
        f"{random.choice(CUES[entity_type])} name{random.choice((':', ' is'))}"
        if entity_type
        else random.choice(_TITLES)
    )
    text = f"{_generate_filler(random, 0)}{prefix} "
    name = _fill_template(random.choice(_FULL_NAME_TEMPLATES), random)
    spans = (
        []
        if entity_type == "thing"
        else [Span("person", len(text), len(text) + len(name))]
    )
    return text + name + random.choice(_SEPARATORS) + _generate_filler(random, 0), spans


def _generate_credential_example(random: Random) -> Example:
    """Generate a secret identifiable by its format or context, or a non-secret value in the same context."""

    def alnum_template(min_length: int, max_length: int) -> str:
        return "*" * random.randint(min_length, max_length)

    draw, is_secret = random.random(), True
    if draw < 0.08:
        context = "{}"
        value = _fill_template(
            f"eyJ{alnum_template(17, 40)}.eyJ{alnum_template(10, 200)}.{alnum_template(10, 90)}",
            random,
        )
    elif draw < 0.16:
        label = f"{random.choice(('', 'RSA ', 'EC '))}PRIVATE KEY"
        body = _fill_template(
            f"{alnum_template(5, 40)}/{alnum_template(5, 30)}\n", random
        )
        context = "{}"
        value = f"-----BEGIN {label}-----\n{body}-----END {label}-----"
    elif draw < 0.22:
        context, value = _fill_template("~://~:{}@~/~", random), _fill_template(
            random.choice(("~", "~#", "W##", "********")), random
        )
    else:
        is_password = random.random() < 0.5
        quote = random.choice(("", "", '"', "'"))
        name = random.choice(_PASSWORD_NAMES if is_password else _KEY_NAMES)
        context = random.choice(_ASSIGNMENT_FORMATS).format(name, f"{quote}{{}}{quote}")
        is_secret = random.random() < 0.6
        # Even a plain word counts as a password when it is quoted.
        secret_templates = (
            *_KEY_TEMPLATES,
            alnum_template(20, 90),
            *_PASSWORD_TEMPLATES * is_password,
            *("~", "~ ~ ~") * (is_password and bool(quote)),
        )
        negative_templates = (
            _NON_SECRET_TEMPLATES
            if is_password and quote
            else _NON_SECRET_TEMPLATES + 2 * _PLAIN_WORD_TEMPLATES
        )
        value = _fill_template(
            random.choice(secret_templates if is_secret else negative_templates), random
        )
    text, suffix = (_generate_filler(random, 0) + context).split("{}")
    spans = [Span("secret", len(text), len(text) + len(value))] if is_secret else []
    return (
        text
        + value
        + suffix
        + random.choice((" ", "\n", ", ", ". "))
        + _generate_filler(random, 0),
        spans,
    )


def _generate_negative_row(random: Random) -> Example:
    """Generate a row of years or measurements, which may pass the Luhn check by chance."""
    templates = random.choice(
        (("Y",), ("N###",), ("N###",), ("#", "N#", "N##", "N###", "N####", "N#####"))
    )
    template = " ".join(random.choices(templates, k=random.randint(5, 12)))
    # Hard negatives are the most useful for training, so sample a few rows and prefer one that passes the check.
    row = max(
        (_fill_template(template, random) for _ in range(6)),
        key=lambda row: passes_luhn(row.replace(" ", "")[:16]),
    )
    return f"{_generate_filler(random, 0)}{row} {_generate_filler(random, 0)}", []


def _generate_positive_row(random: Random) -> Example:
    """Generate a row of two or three space-separated phone numbers, card numbers or IP addresses."""
    text, spans = _generate_filler(random, 0), []
    for kind in random.choices(
        ("phone", "card", "ip"), (3, 2, 1), k=random.randint(2, 3)
    ):
        value = _fill_template(random.choice(_DISTINCTIVE_TEMPLATES[kind]), random)
        value = _with_check_digit(value, True, random) if kind == "card" else value
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += f"{value} "
    return text + _generate_filler(random, 0), spans


def _with_check_digit(card: str, is_valid: bool, random: Random) -> str:
    digits = "".join(filter(str.isdigit, card[:-1]))
    return card[:-1] + random.choice(
        [
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit) == is_valid
        ]
    )


def _sample_value(random: Random) -> tuple[str | None, str | None, str]:
    """Return a random ``(kind, cue, value)``. ``kind`` is None for negatives, and ``cue`` is optional."""
    draw = random.random()
    if draw < 0.25:
        return None, None, _fill_template(random.choice(_NEGATIVE_TEMPLATES), random)
    formats = (
        _CUED_NEGATIVE_TEMPLATES
        if draw < 0.35
        else _CUED_TEMPLATES if draw < 0.6 else _DISTINCTIVE_TEMPLATES
    )
    kind = random.choices(
        list(formats), [len(templates) + 1 for templates in formats.values()]
    )[0]
    cue = (
        random.choice(CUES[kind])
        if formats is _CUED_NEGATIVE_TEMPLATES or random.random() < 0.5
        else None
    )
    value = _fill_template(random.choice(formats[kind]), random)
    if formats is _CUED_NEGATIVE_TEMPLATES or (formats is _CUED_TEMPLATES and not cue):
        return None, cue, value
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    if kind == "card":
        is_valid = random.random() < 0.5
        value = _with_check_digit(value, is_valid, random)
        # A value with an invalid check digit counts as a mistyped card number only if it has a cue word.
        return kind if is_valid or cue else None, cue, value
    return kind, cue, value


def _fill_template(template: str, random: Random) -> str:
    def expand(char: str) -> str:
        if char in "~W":
            return (
                _generate_word(random)
                if char == "~"
                else _generate_word(random).title()
            )
        if char in "^Y":
            return str(
                random.randint(0, 255) if char == "^" else random.randint(1850, 2040)
            )
        return random.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand, template))


def _generate_word(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(3, 9)))


def _generate_filler(random: Random, min_words: int) -> str:
    return "".join(
        f"{_generate_word(random)} " for _ in range(random.randint(min_words, 6))
    )
