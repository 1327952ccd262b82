"""Generate training data for the entity model: synthetic PII and hard negatives embedded in corpus text.

Real PII is rarely labelled and should not be stored in a training set, so all values are randomly generated.
"""

import random
import re
import string
from collections.abc import Sequence
from itertools import product

from tarnhouse.llm.pii.patterns import KINDS, Span, luhn_sum
from tarnhouse.llm.pii.segments import TITLES
from tarnhouse.llm.pii.semi_crf import Example

# Template placeholders: # is a digit, ^ a digit from 2 to 9, % an integer up to 255, ~ a hex digit, <w> a word and
# <W> a capitalised word. The last digit of a card number is replaced with its Luhn check digit.
_STREET_SUFFIXES = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
    "Court",
    "Place",
)
_EMAIL_SEPARATORS = [
    *(
        ("@", "."),
        (" at ", " dot "),
        (" AT ", " DOT "),
        (" [at] ", " [dot] "),
        ("[at]", "[dot]"),
    ),
    *((" (at) ", " (dot) "), ("(at)", "."), (" [at] ", "."), (" @ ", ".")),
]
_ENTITY_TEMPLATES = {
    "email": [
        f"{user}{at}{host}.{tld}".replace(".", dot)
        for user in ("<w>", "<w>.<w>", "<w>##", "<w>.##", "<w>_<w>")
        for at, dot in _EMAIL_SEPARATORS
        for host in ("<w>", "<w>#.<w>")
        for tld in ("com", "org", "net", "edu", "de", "fr", "es", "io")
    ],
    "ip": ["%.%.%.%"] * 3
    + [
        ":".join(["~~~~"] * 8),
        "2001:db8:~~~~::~~~~:~~~:~~~~",
        "fe80::~~~~:~~~~",
        "2001:db8::#",
    ],
    "card": [sep.join(["^###", "####", "####", "####"]) for sep in ("", " ", "-", ".")]
    + ["3### ###### #####"],
    "phone": [
        *("+1 (###) ^##-####", "+1 (###) ^##-####", "+1-^##-^##-####"),
        *("+^# ^# #### ####", "+^# ^## ######", "+^##########"),
        *(
            "(^##) ^##-####",
            "(^##) ^##-####",
            "^##-^##-####",
            "^##.^##.####",
            "^## ^## ####",
            "1-800-^##-####",
        ),
        *(
            "0^# #### ####",
            "0^### ######",
            "(0^#) #### ####",
            "0^ ## ## ## ##",
            "00^# ^## #######",
        ),
    ],
    "ssn": ["###-##-####"],
    "name": ["<W> <W>", "<W> <W>", "<W>", "<W> <W>-<W>"],
    "address": list(
        map(" ".join, product(("^", "%", "^###"), ("<W>", "<W> <W>"), _STREET_SUFFIXES))
    ),
}
# Text that may directly precede an entity. Names are only recognised after a cue word.
_CONTEXT_PREFIXES = {
    "email": ["", "", "", "email ", "e-mail: ", "write to ", "me at "],
    "ip": ["", "", "", "IP ", "from ", "host: ", "at "],
    "card": ["", "", "card ", "card number: ", "Visa "],
    "phone": ["", "", "call ", "phone: ", "Tel. ", "fax ", "on ", "at "],
    "ssn": ["", "SSN ", "SSN: ", "social security number "],
    "name": [f"{title}{sep}" for title in TITLES for sep in (" ", ". ")]
    + ["Dear ", "my name is ", "Name: ", "Regards, ", "best regards, ", "Sincerely, "]
    * 2,
    "address": ["", "", "at ", "lives at ", "address: ", "to "],
}
_HARD_NEGATIVE_TEMPLATES = [
    *("version #.#", "Version #.#.#", "v#.##.#"),
    *("%.%.%.%.%", "^^^#.%.%.%", "%.9##.%.%", "%.%.%.3##", "%.%.%", "BY-SA #.#"),
    *(
        "20##-0#-##",
        "##/0#/20##",
        "##.0#.19##",
        "19##",
        "19##-20##",
        "19## 19## 20##",
        "##:##",
        "##:##:##",
        "at ##:##",
    ),
    *(
        "#",
        "##",
        "###",
        "#####",
        "#,###,###",
        "^ ### ###",
        "$##.##",
        "#.#######",
        "## <W>",
        "^ <W> <W>",
        "### <w>",
    ),
    *("<W> ##, 20##", "## <W> 20##"),
    *(
        "pages ###-###",
        "##.####, -##.####",
        "order ^########",
        "id ^#########",
        "# # # #",
    ),
    *(
        "ISBN 978-#-##-######-#",
        "~" * 40,
        "<w>=" + "~" * 18,
        '<w> = "' + "~" * 32 + '"',
        "~~~~~~~~-~~~~-~~~~-~~~~~~~~",
    ),
    *(
        "@<w>",
        "<w> at <w>",
        "the dot <w>",
        "the name of <W>",
        "name <w>",
        "Dear <w>",
        "<W> <W> #",
        "# @ $#.##",
    ),
]
_TRAILING_PUNCTUATION = ("", "", "", "", ".", ",", ";", ")", "!", "!!", "***", " |")
_FALLBACK_WORDS = "Please see the note that was sent to all of them. We have it in the file with care.".split()


def generate_examples(
    passages: Sequence[Sequence[str]], count: int, seed: int = 0
) -> list[Example]:
    """Generate labelled lines with context words sampled from `passages`, which must be PII-free lists of words."""
    rng = random.Random(seed)
    passages = [words for words in passages if words] + [_FALLBACK_WORDS]
    alphabetic_words = (
        word.lower()
        for words in passages
        for word in words
        if word.isascii() and word.isalpha()
    )
    vocabulary = sorted(set(alphabetic_words) - {"at", "dot"})

    def sample_context_words() -> list[str]:
        words = rng.choice(passages)
        return list(
            words[rng.randrange(len(words)) :][: rng.choice((0, 1, 2, 3, 3, 4))]
        )

    examples = []
    for _ in range(count):
        line = "".join(f"{word} " for word in sample_context_words())
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind = rng.choice([*KINDS, "email", "phone", "name", *[None] * 6])
            if kind is None:
                line += _generate_hard_negative(rng, vocabulary)
            else:
                line += rng.choice(_CONTEXT_PREFIXES[kind])
                value = _fill_template(
                    rng.choice(_ENTITY_TEMPLATES[kind]), rng, vocabulary
                )
                spans.append(Span(kind, len(line), len(line) + len(value)))
                line += _with_checksum(value, 0) if kind == "card" else value
            line += f"{rng.choice(_TRAILING_PUNCTUATION)} "
        examples.append(Example(line + " ".join(sample_context_words()), spans))
    return examples


def _generate_hard_negative(rng: random.Random, vocabulary: list[str]) -> str:
    if rng.random() < 0.15:
        return _with_checksum(
            _fill_template(rng.choice(_ENTITY_TEMPLATES["card"]), rng, vocabulary),
            rng.randrange(1, 10),
        )
    return _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng, vocabulary)


def _fill_template(template: str, rng: random.Random, vocabulary: list[str]) -> str:
    choices = {
        "#": string.digits,
        "^": string.digits[2:],
        "%": range(256),
        "~": string.hexdigits[:16],
    }

    def fill_placeholder(match: re.Match) -> str:
        value = str(rng.choice(choices.get(match[0], vocabulary)))
        return value.capitalize() if match[0] == "<W>" else value

    return re.sub(r"[#^%~]|<[wW]>", fill_placeholder, template)


def _with_checksum(number: str, remainder: int) -> str:
    digits = "".join(filter(str.isdigit, number[:-1]))
    return f"{number[:-1]}{(remainder - luhn_sum(digits + '0')) % 10}"
