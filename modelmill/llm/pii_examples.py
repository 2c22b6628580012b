"""Generate synthetic annotated sentences for training the default PII model.

All names, numbers and credentials are fictitious. In a template, `#` is a digit, `?` an uppercase letter
or digit, `%` a letter or digit, `^` a hexadecimal digit, and a field in braces is sampled from a word list.
"""

from __future__ import annotations

import random
import re
import string

from modelmill.llm.span_model import AnnotatedText, Span

GIVEN_NAMES = """Ahmed Aisha Alex Alice Ana Anna Bob Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth
Emily Emma Fatima George Hans Helen Hiroshi Ivan James Jane Jean Jennifer John Jose Juan Julia Karl Laura Linda
Lucas Luis Maria Marie Mary Michael Mohammed Olga Olivia Paul Peter Pierre Priya Richard Robert Sarah Sofia
Susan Thomas Wei William Yuki""".split()

# Context words that can introduce an entity, even one that looks like ordinary text.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau dear name password passwd pwd secret token key".split()
)

_ENTITY_TEMPLATES = {
    "email": (
        "{word}.{word}@{word}.{domain}",
        "{word}.##@{word}#.{word}.{domain}",
        "{word}@{word}.{domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}.{word} [at] {word} [dot] {domain}",
        "{word}(at){word}.{domain}",
        "{word} (at) {word} (dot) {domain}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "2001:0db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+1 (###) 555-####",
        "(###) 555-####",
        "###-555-####",
        "###.555.####",
        "+## ## #### ####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "address": ("{house} {Word} {street}", "{house} {Word} {Word} {street}"),
    "name": ("{given} {Word}", "{given} {Word}", "{given} {given} {Word}"),
    "national_id": ("###-##-####",),
    "secret": ("AKIA" + "?" * 16, "ghp_" + "%" * 36, "sk-" + "%" * 32),
}
# Templates that only count as entities when preceded by one of the associated prefixes.
_CUED_ENTITY_TEMPLATES = {
    "name": (
        ("{Word}", "{Word} {Word}", "{given} {Word}"),
        (
            "Mr. ",
            "Mr ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Dr ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Dear ",
            "name is ",
            "Name: ",
        ),
    ),
    "secret": (
        ("^" * 18, "^" * 32, "^" * 40, "%" * 12, "%" * 24, "{word}##", "{Word}####"),
        (
            *(
                "password=",
                "password: ",
                "password is ",
                'password = "',
                "passwd=",
                "pwd=",
                "secret=",
                "secret: ",
            ),
            *("token=", "token: ", 'token = "', "api_key=", 'api_key = "', "API key: "),
        ),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "#.#",
        "#.##",
        "$##.##",
        "#,###",
        "#,###,###",
        "##:##",
        "##-##",
    ),
    *(
        "20##-0#-1#",
        "##/##/20##",
        "19##-20##",
        "## ## ##",
        "## ### #### ## #",
        "v#.#.#",
        "Version #.#",
        "version #",
    ),
    *(
        "CC BY-NC 4.0",
        "ISBN 978-#-###-#####-#",
        "order ########",
        "commit " + "^" * 40,
        "^" * 7,
        "?????",
        "{word}#",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "the {Word} {Word}",
        "## {Word} {Word}",
    ),
    *(
        "{word}.{domain}",
        "www.{word}.{domain}",
        "{cue} {word}",
        "{cue} is {word}",
        "{cue} of {Word}",
        "{house} {word}",
    ),
)
_WORD_LISTS = {
    "given": GIVEN_NAMES,
    "cue": CUE_WORDS,
    "domain": "com org net edu io de fr".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way".split(),
    "octet": [str(number) for number in range(256)],
    "house": [str(int(1.2**power)) for power in range(50)],
}
_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_uppercase + string.digits,
    "%": string.ascii_letters + string.digits,
    "^": "0123456789abcdef",
}
_COMMON_WORDS = (
    "the of and to in is at for on with by call from de la le der und que".split()
)
_SYLLABLES = "ba co da el fi go han is jo ka le mi no or pe qui ra son ter un vi wa th ing é ü".split()
_SEPARATORS = (" ",) * 10 + (", ", ". ", ".\n", "\n", ": ", " | ", "!! ", "*** ")


def generate_examples(count: int = 4000, seed: int = 0) -> list[AnnotatedText]:
    """Generate synthetic sentences that each contain one or two entities or hard negatives."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        text, spans = _random_text(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            kind, prefix, value = _random_entity_or_negative(rng)
            start = len(text) + len(prefix)
            spans += [Span(kind, start, start + len(value))] if kind else []
            text += (
                prefix
                + value
                + '"' * prefix.endswith('"')
                + rng.choice(_SEPARATORS)
                + _random_text(rng)
            )
        use_uppercase = rng.random() < 0.06 and all(
            span.kind not in ("name", "address") for span in spans
        )
        examples.append(AnnotatedText(text.upper() if use_uppercase else text, spans))
    return examples


def _random_entity_or_negative(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random (kind, prefix, value) tuple, where kind is None for a hard negative."""
    random_value = rng.random()
    if random_value < 0.38:
        return None, "", _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
    if random_value < 0.62:
        kind, (templates, prefixes) = rng.choice(list(_CUED_ENTITY_TEMPLATES.items()))
        return kind, rng.choice(prefixes), _fill_template(rng, rng.choice(templates))
    kind = rng.choice(list(_ENTITY_TEMPLATES))
    return kind, "", _fill_template(rng, rng.choice(_ENTITY_TEMPLATES[kind]))


def _random_word(rng: random.Random) -> str:
    return "".join(
        [rng.choice(_SYLLABLES[:-2]), *rng.choices(_SYLLABLES, k=rng.randrange(4))]
    )


def _random_text(rng: random.Random) -> str:
    text = ""
    for _ in range(rng.randrange(3)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
        text += (
            word.capitalize() if "." in text[-2:] or rng.random() < 0.1 else word
        ) + rng.choice(_SEPARATORS)
    return text


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] in ("word", "Word"):
            return (
                _random_word(rng)
                if match[1] == "word"
                else _random_word(rng).capitalize()
            )
        return rng.choice(_WORD_LISTS[match[1]] if match[1] else _ALPHABETS[match[0]])

    return re.sub(r"\{(\w+)\}|[#?%^]", fill_placeholder, template)
