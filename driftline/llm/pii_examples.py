"""Generate synthetic PII-annotated sentences to bootstrap a model when no labelled data is available.

All names, numbers and secrets are randomly generated. Hard negatives, such as versions, prices, hashes and
numbers that fail validation, appear unlabelled in the same contexts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.llm.pii_features import WORD_CLASSES
from driftline.llm.pii_patterns import Span, is_card_number

# Brackets delimit the entity. Each # is a random digit, and `_generate_slot_value` fills each slot in braces.
_ENTITY_TEMPLATES = {
    "email": "[{word}@{word}.{tld}]|[{word}.{word}@{word}.{tld}]|mail: [{word}_##@{word}.{tld}]|"
    "[{word}.##@{word}#.{word}.{tld}]|<[{word}##@{word}-{word}.{tld}]>|[{word} @ {word}.{tld}]",
    "ip": "[{byte}.{byte}.{byte}.{byte}]|host [{byte}.{byte}.{byte}.{byte}]:####",
    "card": "[{card}]|card [{card}]|[{grouped_card}]",
    "phone": "[+# (###) ###-####]|[+## ### #######]|[+## # ## ## ## ##]|[+###########]|[+#-###-###-####]|"
    "[(###) ###-####]|[###-###-####]|{phone}: [###.###.####]|{phone} [0### ######]|{phone}: [0# ## ## ## ##]|"
    "{phone} me at [###-####]|{phone}: [##########]",
    "name": "[{Given} {Word}]|[{Given} {Word}]|{Title}. [{Word}]|{Title}. [{Word} {Word}]|{Title} [{Word}]|"
    "{Title}. [{Given} {Word}]|my name is [{Word} {Word}]|Dear [{Given} {Word}],|[{Given} {Word}-{Word}]|"
    "ich heiße [{Word} {Word}]|me llamo [{Word} {Word}]",
    "address": "[{number} {Word} {Street}]|at [{number} {Word} {Word} {Street}]|[{Word} {Street} {number}]|"
    "[{number} {Word} {Street}, {Word}, {AA} #####]|[{number} rue {Word}]",
    "birth_date": "{birth} on [{day}/{month}/{year}]|{birth}: [{year}-{month}-{day}]|{birth} [{day} {Month} {year}]|"
    "{birth} am [{day}.{month}.{year}]|{birth} on [{Month} {day}, {year}]|{birth}: [{month}/{day}/{year}]",
    "national_id": "[###-##-####]|{identity}: [###-##-####]|{identity} number [#########]|{identity} no. [{AA}#######]",
    "iban": "[{AA}## #### #### #### #### ##]|IBAN [{AA}####################]|IBAN: [{AA}## #### #### #### #### ####]",
    "secret": "{secret}=[{key}]|{secret} = \"[{key}]\"|{secret}: [{key}]|{word}_{secret}='[{key}]'|{secret} [{key}]|"
    "{secret} is [{word}##]|{secret}=[{Word}###]|{secret}: [{word}#]|[AKIA{capitals}]|[AKIA{capitals}]|"
    "[ghp_{base62}]|[sk-{base62}]",
}
_HARD_NEGATIVE_TEMPLATES = (
    "{thing} #.#|{Thing} #.#.|{thing} #.##.#|v#.#.#|{thing} #|{thing} #########|{thing} ###-####|{thing}: ##########|"
    '{thing} {hex}|{thing}={hex}|{hex}|{word}={word}|{word}: {word}|{word} = {number}|{word}="{Word}"|{word}##|'
    "{year}|in {year}|{year}-{month}-{day}|on {day}/{month}/{year}|{day}.{month}.{year}|{Month} {day}, {year}|"
    "{day} {Month} {year}|{year}-{year}|{number}|{number} {word}|{number} {Word}|$#,###.##|##.# %|##:##|+##|+# ###|"
    "###,###,###|######|##########|{no_card}|{no_card}|card {no_card}|{grouped_no_card}|{number} {number} {number}|"
    "{byte}.{over_byte}.{byte}.{byte}|{over_byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{over_byte}|"
    "{byte}.{byte}.{over_byte}.{byte}|{byte}.{byte}.{byte}|978-#-###-#####-#|@{word}|{AA} {AA}-{AA} #.#|{AA}-####|"
    "{Word} {Word}|{Word} {Word}|{common} {Word} {Word}|{common} {Word} {Word}|{Common} {Word}|{Common} {Common}|"
    "{Word} {Word} {Word} {Word}|the {Word} {Word}, {Thing} #|{Word}. {Word} {Word}|{CAPITALS}|"
    "{year} {common} {Word} {Word}|{number} {Word} {Word}|{Word} {Word} {number}|"
    "the {secret} of {number} {word}|{secret} {common} {word} {year}|{phone} {number} {word}|{birth} in {year}"
)
_COMMON_WORDS = "the of and to a in is that it for was on with as be this by are at from der die und von de la le et el que"
_MONTHS = "January February March April May June July August September October November December"
_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_examples(spark: SparkSession, n_examples: int = 6000) -> DataFrame:
    """Generate a deterministic DataFrame of synthetic examples with `text` and `spans` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(example, batch["id"].to_pylist()))
            yield pa.record_batch([texts, spans], schema=arrow_schema)

    return spark.range(n_examples, numPartitions=1 + n_examples // 2000).mapInArrow(
        generate_batches, _SCHEMA
    )


def example(seed: int) -> tuple[str, list[Span]]:
    """Generate a text and its spans from filler words and two templates, each an entity or a hard negative."""
    rng = Random(seed)
    text, spans = _generate_filler(rng), []
    for _ in range(2):
        if rng.random() < 0.5:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            parts = re.split(r"[\[\]]", rng.choice(_ENTITY_TEMPLATES[kind].split("|")))
            prefix, entity, suffix = (_fill_template(part, rng) for part in parts)
            spans.append(Span(kind, len(text + prefix), len(text + prefix + entity)))
            text += prefix + entity + suffix
        else:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES.split("|")), rng)
        allow_capitalized = not text[-1].isalpha() or text[-1].isupper()
        text += _fill_template(
            rng.choice(
                [
                    " ",
                    " ",
                    ", ",
                    ". {Word} ",
                    ".\n",
                    " {Word} " if allow_capitalized else " ",
                ]
            ),
            rng,
        )
        text += _generate_filler(rng)
    return text.rstrip(), spans


def _generate_filler(rng: Random) -> str:
    template_weights = {
        "{word} ": 4,
        "{common} ": 4,
        "{word}, ": 1,
        "{word}. {Word} {common} ": 1,
        "{word}. ": 1,
    }
    templates = rng.choices(
        list(template_weights), list(template_weights.values()), k=3
    )
    return _fill_template("".join(templates[: rng.randrange(4)]), rng)


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"#|\{(\w+)\}",
        lambda slot: _generate_slot_value(slot[1] or "digit", rng),
        template,
    )


def _generate_slot_value(name: str, rng: Random) -> str:
    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if name in WORD_CLASSES:
        return rng.choice(WORD_CLASSES[name].split())
    match name:
        case "digit":
            return rng.choice(string.digits)
        case "number":
            return str(rng.randint(1, 10 ** rng.randint(1, 4)))
        case "byte" | "over_byte" | "year":
            return str(
                rng.randint(
                    *{"byte": (0, 255), "over_byte": (256, 999), "year": (1930, 2030)}[
                        name
                    ]
                )
            )
        case "day" | "month":
            return f"{rng.randint(1, 28 if name == 'day' else 12):02}"
        case "Month" | "common" | "tld":
            return rng.choice(
                {
                    "Month": _MONTHS,
                    "common": _COMMON_WORDS,
                    "tld": "com org net de fr es io",
                }[name].split()
            )
        case "word":
            return generate_string(string.ascii_lowercase, 2, 10)
        case "AA":
            return generate_string(string.ascii_uppercase, 2, 2)
        case "CAPITALS":
            return generate_string(string.ascii_uppercase, 8, 18)
        case "capitals":
            return generate_string(
                string.ascii_uppercase + "234567"[: rng.choice([0, 6])], 16, 16
            )
        case "hex":
            return generate_string("0123456789abcdef", 12, 64)
        case "base62":
            return generate_string(string.ascii_letters + string.digits, 20, 48)
        case "key":
            return _generate_slot_value(rng.choice(["hex", "base62"]), rng)
        case "card" | "no_card" | "grouped_card" | "grouped_no_card":
            length = 16 if "grouped" in name else rng.choice([13, 15, 16, 16, 19])
            while is_card_number(
                digits := generate_string(string.digits, length, length)
            ) == ("no_" in name):
                continue
            return (
                rng.choice(" -").join(re.findall("....", digits))
                if "grouped" in name
                else digits
            )
    return _generate_slot_value(name.lower(), rng).capitalize()
