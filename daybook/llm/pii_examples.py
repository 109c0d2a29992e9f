"""Synthetic training examples for the span model, used when no labeled data is available.

Every value is generated from random characters and inserted among words from the corpus.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, lit, sequence

from daybook.llm.batches import add_columns
from daybook.llm.frames import clean_text_column
from daybook.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    MAILBOX_STOPWORDS,
    STREET_WORDS,
    Span,
    iban_remainder,
)

# Template placeholders that expand to a random character. In addition, "*" expands to a random
# lowercase word and "^" to a capitalized one.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "&": string.ascii_uppercase + "234567",
    "~": string.ascii_letters + string.digits,
    "?": string.ascii_letters + string.digits + "+/",
}

# Templates for values that are PII even without a preceding cue word.
_DISTINCTIVE_TEMPLATES = {
    "mailbox": [
        *[
            "* [at] * [dot] com",
            "*.*(at)*.org",
            "*## at * dot net",
            "*{at}*{dot}*{dot}uk",
        ],
        *["*.* at *.com", "* at * dot com", "* @ *.org"],
    ],
    "telephone": ["(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"],
    "ssn": ["###-##-####"],
    "iban": ["DE00" + "#" * 18, "GB00 &&&& #### #### #### ##", "ES00" + " ####" * 5],
    "ipv6": ["2001:db8" + ":%%%%" * 6, "2%%%:%%%:%%::%%%%", "fe80::%%%%:%%%:%%%%:%%%%"],
    "address": [
        f"{house} {word}" for house in ("## ^", "#### ^ ^") for word in STREET_WORDS
    ],
    "secret": [p + ("&" * 16 if p.isupper() else "~" * 32) for p in KEY_PREFIXES],
}

# Templates for values that are PII only after a cue word.
_AMBIGUOUS_TEMPLATES = {
    "mailbox": ["* at *.com", "^ at *.*.org"],
    "telephone": [
        "#" * 10,
        "0#### ######",
        "### ####",
        "0# ## ## ## ##",
        "### ### ###",
    ],
    "ssn": ["#" * 9, "### ## ####"],
    "account": [
        "#" * 8,
        "#" * 12,
        "#" * 13,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####",
    ],
    "birthdate": ["1#/0#/19##", "19##-0#-2#", "2#.0#.200#", "#/1#/19##"],
    "secret": [
        *[
            "%" * 18,
            "%" * 32,
            "%" * 40,
            "%" * 64,
            "&" * 40,
            "~" * 10,
            "~" * 24,
            "^##!*",
            "*##",
        ],
        *["?" * 43 + "=", "?" * 400, ".".join(["~" * 36] * 3)],
    ],
}

# Templates for values that only resemble PII.
_NON_PII_TEMPLATES = [
    *[
        "*",
        "^",
        "*_*_*",
        "^^^^^",
        "&" * 20,
        "*-*-*-####",
        "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12,
    ],
    *[
        "19##-20##",
        "19## 19## 20##",
        "978-#-###-#####-#",
        "## ### ###",
        "###.###.###",
        "##.######",
    ],
    *["1#:3#:0#", "%%:%%:%%:%%", "&&##" + "#" * 12, "## * at *.*"],
]

_CUE_TEMPLATES = [
    "{} {}",
    "{}: {}",
    "{} is {}",
    "{} number is {}",
    "{} on {}",
    "{}={}",
    '{} = "{}"',
]

# Fraction of examples in which a PII cue word is followed by a non-PII value.
_HARD_NEGATIVE_RATE = 0.15


def generate_synthetic_examples(sample: DataFrame, n_examples: int = 4000) -> DataFrame:
    """Generate about ``n_examples`` short texts, each with one synthetic value, and their ``spans``.

    Context words come from the ``text`` of the sample's rows, each of which is used equally often
    and at least once. Only alphabetic words are used, so no real PII is left unlabeled.
    """
    examples_per_row = max(1, n_examples // max(1, sample.count()))
    replicated = sample.select(
        explode(sequence(lit(1), lit(examples_per_row))).alias("use"),
        clean_text_column("text").alias("text"),
    )

    def generate_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            yield list(zip(*map(_generate_example, batch.to_pylist())))

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples = add_columns(
        replicated, concat_ws(" ", "use", "text"), schema, generate_batches
    )
    return examples.select("text", "spans")


def _generate_example(source: str) -> tuple[str, list[Span]]:
    """Insert one synthetic value among words sampled from ``source``, which also seeds the RNG."""
    rng = Random(source)
    words = [word for word in source.split() if word.isalpha()] or ["word"]
    left, right = (" ".join(rng.sample(words, min(len(words), 6))) for _ in range(2))
    if rng.random() < _HARD_NEGATIVE_RATE:
        return f"{left} {_generate_hard_negative(words, rng)} {right}", []

    templates = rng.choice(
        [
            _DISTINCTIVE_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            _AMBIGUOUS_TEMPLATES,
            {None: _NON_PII_TEMPLATES},
        ]
    )
    kind = rng.choice(list(templates))
    value = _fill_template(rng.choice(templates[kind]), rng)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )

    has_pii_cue = kind is not None and rng.random() < 0.5
    is_pii = has_pii_cue or templates is _DISTINCTIVE_TEMPLATES
    cue = rng.choice(CUES[kind] if has_pii_cue else NON_PII_CUES)
    phrase = value
    if has_pii_cue or (not is_pii and rng.random() < 0.5):
        cue = rng.choice([cue, cue.capitalize(), cue.upper()])
        phrase = rng.choice(_CUE_TEMPLATES).format(cue, value)

    start = len(left) + 1 + phrase.rindex(value)
    text = f"{left} {phrase}{rng.choice(['', '', '.', ','])} {right}"
    return text, [Span(kind, start, start + len(value))] if is_pii else []


def _generate_hard_negative(words: list[str], rng: Random) -> str:
    """Generate a cue followed by non-PII, like ``token: string`` or ``contact us at example.com``."""
    if rng.random() < 0.3:
        cue = rng.choice(CUES["mailbox"])
        return (
            f"{cue} {rng.choice(MAILBOX_STOPWORDS)} at {_fill_template('*.com', rng)}"
        )
    value = rng.choice("._-/").join(rng.choices(words, k=rng.choice([1, 1, 2, 3])))
    cue_template = rng.choice(
        [template for template in _CUE_TEMPLATES if ":" in template or "=" in template]
    )
    return cue_template.format(rng.choice(CUES["secret"]), value)


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "*^":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            return word.capitalize() if char == "^" else word
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
