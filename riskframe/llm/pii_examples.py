"""A small synthetic PII training set for users without labelled data of their own.

All sentences, names, numbers and keys are randomly generated from the templates below.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.columns import TEXT
from riskframe.llm.span_tagger import SPANS_SCHEMA, Span, is_valid_card_number
from riskframe.operators.frames import create_small_df

# Template syntax: [...] marks the PII span and {a|b} is a random choice. <N> is a name, <w> a word,
# <n> a number, and <c> and <i> are card numbers with a valid and an invalid check digit. <3d> is
# three digits; likewise X is uppercase, x lowercase, h hex and a alphanumeric.
PII_TEMPLATES = {
    "name": [
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sr.|Sra.} [{<N>|<N> <N>}]",
        "{name is|Name:|named|signed|Dear|Sincerely,|Regards,} [{<N> <N>|<N> <1X>. <N>}]",
    ],
    "address": [
        "{at |to |address: ||}[<n> {<N>|<N> <N>} {Street|Avenue|Road|Lane|Drive|Boulevard}]",
        "{at |address: |}[<n> <N> {Street|Avenue|Road|Lane}, <N>, <2X> <5d>]",
    ],
    "birth_date": [
        "{born|born on|DOB|DOB:|birth:|birthday} [{<2d>/<2d>/<4d>|<4d>-<2d>-<2d>|<2d>.<2d>.<4d>}]",
    ],
    "local_phone": [
        "{call |phone: |tel. |fax |||}[{(<3d>) <3d>-<4d>|<3d>-<3d>-<4d>|<3d>.<3d>.<4d>}]",
        "{call|phone:|tel.|mobile} [{<10d>|<3d> <3d> <4d>|<5d> <6d>|<3d>-<4d>}]",
    ],
    "id_number": [
        "{SSN |SSN: |number ||}[<3d>-<2d>-<4d>]",
        "{passport|passport number|licence|SSN} [{<1X><8d>|<2X><7d>|<9d>}]",
    ],
    "account": [
        "{IBAN |account ||}[{<2X><20d>|<2X><2d> <4d> <4d> <4d> <4d> <2d>|<2X><2d><4X><14d>}]",
        "{account|account number|card|card number} [{<10d>|<12d>|<16d>}]",
        "{<i> |<n> |<n>.<n>.<n>.<n> |<3d>-<4d> ||}[<c>]{ <i>| <n>.<n>.<n>.<n>||}",
    ],
    "secret": [
        "{token|secret|password|api_key|key}{ =|:} {\"[<40h>]\"|'[<32a>]'|[<32h>]|[<24a>]}",
        '{token|secret|api_key} = {"[<40h>]"|"[<64h>]"|"[<48a>]"|[<40a>]}',
        "{password|password is|password:|passphrase} [{<N><3d>|<w><2d>|<w>_<4d>}]",
    ],
    "spelled_email": [
        "[{<w>|<w>.<w>|<w><2d>} (at) <w>{ (dot) |.}{com|org|net}]",
    ],
}

# Plain text, followed by hard negatives that resemble PII.
PLAIN_TEMPLATES = [
    "<w>",
    "<w>{|,}",
    "{the|of|to|at|on|is|in|a}",
    "<w>. {|<N>. |To. |Is. |<1X><1x>. |<1X><2x>. }<N>",
]
HARD_NEGATIVE_TEMPLATES = [
    "<w>{|.} <N>{|.|,} <1X>{ <w>|. <N>|, <w>}",
    "{<1X><1x>|<1X><2x>|<1X><3x>}{.|,|} <N>{| <N>|. <N>}",
    "{<N>|<N> <N>|<N> <N> <N> <N>|<N>, <N>|<w>. <1X>. <N>|<w>. <1X> <w>|<N>. <N> <N>}",
    "{at|on|is|to|the} {<N>|<N> <N>|<n>|<N> <N>.}{|. <N>}",
    '{<2X>|<4X> <3X> <6X>|<5X>! <2X>!|<w> | <N> | <w>|<w>*** <N>%%%|(<w>)|"<N> <w>"|<w>: <N>}',
    "{<n>|<4d>|<n>%|$<n>.<2d>|<1d>.<2d>.<1d>|<n>,<3d>|<2d>:<2d>|<4d>-<4d>|<n> <N>|<4d> <N> <N>}",
    "{on |in |}{<2d>/<2d>/<4d>|<4d>-<2d>-<2d>|<2d>.<2d>.<4d>}",
    "{order |item |number |||}{<6d>|<9d>|<10d>|<i>|<i>|<i> <i>|<n> <n> <n>|<1X><2d>}",
    '{<w> = <n>|<w> = "<w>"|<w>_<w>|commit <40h>|https://<w>.example/<w>/<n>|<w>.<w>}',
    "{name|call|key|token|account|card|number|password|born|address|signed|road|drive} <w>",
]

# One of these is repeated many times to simulate headings, lists and spam.
LIST_TEMPLATES = [
    "<N>",
    "<N>,",
    "<N>.",
    "<1X>",
    "<1X>.",
    "<2X>",
    "<w>",
    "<w>.",
    "at",
    "At",
    "is",
    "Is",
]

_ALPHABETS = {
    "d": string.digits,
    "X": string.ascii_uppercase,
    "x": string.ascii_lowercase,
    "h": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
}


def build_synthetic_examples(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Build a DataFrame of `text` and `spans` in which a third of the rows contain no PII."""
    fields = ("kind", "start", "end")
    rows = [
        (text, [dict(zip(fields, span)) for span in spans])
        for text, spans in generate_synthetic_sentences(count, seed)
    ]
    return create_small_df(spark, rows, f"{TEXT} string, spans {SPANS_SCHEMA}")


def generate_synthetic_sentences(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate sentences and their PII spans, deterministically for a given seed."""
    rng, sentences = Random(seed), []
    # Weight each template by its number of alternatives.
    templates = [
        (kind, template)
        for kind in PII_TEMPLATES
        for template in PII_TEMPLATES[kind]
        for _ in template.split("|")
    ]
    for i in range(count):
        kind, template = (
            rng.choice(templates)
            if i % 3
            else ("", rng.choice(HARD_NEGATIVE_TEMPLATES))
        )
        parts = [
            *_sample_context_templates(rng),
            template + rng.choice(["", "", ".", ","]),
            *_sample_context_templates(rng),
        ]
        annotated = _fill_template(" ".join(parts), rng)
        spans = [(kind, annotated.index("["), annotated.index("]") - 1)] if kind else []
        sentences.append((annotated.replace("[", "").replace("]", ""), spans))
    return sentences


def _sample_context_templates(rng: Random) -> list[str]:
    if rng.random() < 0.05:
        return [rng.choice(LIST_TEMPLATES)] * rng.randint(5, 40) + ["<w>"]
    groups = rng.choices(
        [PLAIN_TEMPLATES, HARD_NEGATIVE_TEMPLATES], [3, 1], k=rng.randrange(5)
    )
    return [rng.choice(templates) for templates in groups]


def _fill_template(template: str, rng: Random) -> str:
    def choose_alternative(match: re.Match) -> str:
        # A pipe with a space on both sides is literal text, as in a table.
        return rng.choice(re.split(r"(?<! )\||\|(?! )", match[1]))

    def fill_placeholder(match: re.Match) -> str:
        length, kind = match.groups()
        if length:
            return "".join(rng.choices(_ALPHABETS[kind], k=int(length)))
        if kind in "ci":
            candidates = iter(lambda: "".join(rng.choices(string.digits, k=16)), None)
            return next(
                n for n in candidates if is_valid_card_number(n) == (kind == "c")
            )
        word = "".join(
            rng.choices(string.ascii_lowercase, k=round(rng.triangular(1, 18, 3)))
        )
        number = rng.randrange(1, 10 ** rng.randint(1, 4))
        return {"w": word, "N": rng.choice(_ALPHABETS["X"]) + word, "n": str(number)}[
            kind
        ]

    return re.sub(
        r"<(\d*)(\w)>",
        fill_placeholder,
        re.sub(r"\{(.*?)\}", choose_alternative, template),
    )
