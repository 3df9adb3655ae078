"""Synthetic sentences with PII and hard negatives, for training when no annotated text is available.

All values are randomly generated. A model trained on them learns common formats and cue words. Annotated text from the
target corpus, alone or combined with these examples, produces a better model.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from random import Random

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.scratch import literal_frame

SCHEMA = "text: string, labels: array<struct<kind: string, start: int, end: int>>"

# Each wildcard in a value format is replaced with a random character from its alphabet.
WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "~": "012",
    "*": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}
FILLER_WORDS = "the and of to we it was for please see und der mit le pour avec el con por note here now thanks".split()


def _identity(value: str) -> str:
    return value


def _with_card_checksum(value: str) -> str:
    payload_digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(payload_digits)
    )
    return f"{value[:-1]}{-luhn_sum % 10}"


def _with_iban_checksum(value: str) -> str:
    numeric_iban = int(
        "".join(
            str(int(char, 36)) for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
        )
    )
    return f"{value[:2]}{98 - numeric_iban % 97:02}{value[4:]}"


@dataclass(frozen=True)
class Template:
    """Pipe-separated value formats (`shapes`) and preceding phrases (`lead_ins`). `kind` is None for hard negatives."""

    kind: str | None
    shapes: str
    lead_ins: str
    finish: Callable[[str], str] = _identity


_CARD_FORMATS = "4###############|4### #### #### ####|51##-####-####-####|37## ###### #####|55##.####.####.####"
_IBAN_FORMATS = "DE## #### #### #### #### ##|GB##BANK##############|NL##BANK##########"
_DATE_FORMATS = "19##-0%-~%|~%/0%/19##|~%.0%.20~#|%/~%/19##|20~#-1~-~%"
_NAME_FORMATS = (
    "^??? ^?????|^????? ^. ^????|^?? ^???? ^??????|^???? ^???-^????|^???? van ^????|^?? ^??"
    "|^????????? ^?????????|^??????? ^?????? ^???????|^??????????? ^?????????? ^???????????"
)
_STREET_FORMATS = "%# ^???? Street|%## ^?? ^???? Road|%### ^????? Ave|% ^??? Lane|%# rue de ^?????|^????straße %#|Calle ^???? %"

TEMPLATES = (
    Template(
        "email",
        "?????.??##@?????.com|?????? [at] ????? [dot] org|????(at)??????(dot)net",
        "|email|write to",
    ),
    Template(
        "ip",
        "1##.%#.1##.%|%#[.]1##[.]%#[.]1##|2001:db8:****::****|fe80::****:****:****:****",
        "|client|IP:",
    ),
    Template(
        "card",
        _CARD_FORMATS,
        "|card|Visa:|paid by card no.|tarjeta",
        _with_card_checksum,
    ),
    # A mistyped card number fails the checksum but still exposes the real number.
    Template("card", _CARD_FORMATS, "|card|carte"),
    Template(
        "phone",
        "(%##) %##-####|%##-%##-####|%##.%##.####|+%# ## #### ####|0% ## ## ## ##",
        "|call|Tel.|fax:",
    ),
    Template(
        "phone",
        "+1 (%##) %##-####|0%## #######|0%#/#######|+%###########|0%# #### ####",
        "|phone|mobile:",
    ),
    Template(
        "phone",
        "%#########|%##-####|0%#########|%## ### ###",
        "phone|call me on|cell:|Telefon",
    ),
    Template(
        "national_id", "%##-##-####|1##-##-####|0%#-##-####", "|SSN|social security no."
    ),
    Template(
        "national_id", "%########|%## ## ####", "SSN:|national id|taxpayer number"
    ),
    Template("iban", _IBAN_FORMATS, "|IBAN", _with_iban_checksum),
    Template("birth_date", _DATE_FORMATS, "born|born on|date of birth:|DOB|geboren am"),
    Template(
        "name", _NAME_FORMATS, "Dear|Name:|my name is|Patient|signed by|Regards,|Mr.|Dr"
    ),
    Template(
        "name",
        f"^???|^??????|^????-^????|{_NAME_FORMATS}",
        "Mr.|Mrs|Ms.|Dr.|Frau|Mme|Sra.",
    ),
    Template("address", _STREET_FORMATS, "||address:|lives at|ship to"),
    # Without a cue word, a person's name is indistinguishable from a place or product name.
    Template(None, _NAME_FORMATS, "|in|from the|the patient left for|the name of"),
    Template(
        None,
        "^?????? %#|^??? %|^???? ^???? 20##|%# ^??????|% ^???? ^?????|19## ^???? ^??? ^?????",
        "|see|in",
    ),
    Template(None, _DATE_FORMATS, "||on|released|updated|since"),
    Template(
        None,
        f"{_CARD_FORMATS}|%##-%##-####|%##-##-####|%#########",
        "order|invoice no.|tracking|serial:|ticket|SKU",
    ),
    Template(
        None,
        "%########|1#########|%#########|1############|9###############|%######|8###########",
        "|timestamp",
    ),
    Template(None, "978-#-###-#####-#|978##########|0-###-#####-#", "ISBN|ISBN:"),
    Template(
        None,
        "$%######|%## ### ###|%.###.###|%.########|19## 19## 20##|19##-20##|# # # # # # # # #",
        "|total",
    ),
    Template(None, "%.#.%###.%##|1#.#.%####.#|%##%.%.%.%", "|version|build"),
    Template(None, "%.#.#.#|1#.#.#.1#", "version|build"),
    Template(None, "1#:%#:%#|0%:~#:~#|**:**:**:**:**:**|1:%:%", "|at|ratio"),
    Template(None, "?????@%.#.#|????@??????|??????@%#|???(at)????", "|install|run"),
    Template(
        None,
        "**a#########f*****|?#############??**|********-****-4***-a***-############|AB##########",
        "|key",
    ),
    Template(
        None,
        "#########e*******|*****c#######|XK##AB##CD##EF##|AB## #### #### ####|0000 0000 0000 0000",
        "|id",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return `count` labelled sentences in the schema expected by `fit_pii_model`."""
    return literal_frame(spark, generate_sentences(count, seed), SCHEMA)


def generate_sentences(count: int, seed: int) -> Iterator[dict]:
    rng = Random(seed)
    for template in rng.choices(TEMPLATES, k=count):
        value_format, lead_in = (
            rng.choice(options.split("|"))
            for options in (template.shapes, template.lead_ins)
        )
        value = template.finish(
            "".join(rng.choice(WILDCARDS.get(char, char)) for char in value_format)
        )
        prefix = "".join(
            f"{word} "
            for word in rng.choices(FILLER_WORDS, k=rng.randrange(3)) + lead_in.split()
        )
        suffix = rng.choice(
            [
                "",
                ".",
                ",",
                f" {rng.choice(FILLER_WORDS)}",
                f". {rng.choice(FILLER_WORDS)}",
            ]
        )
        label = {
            "kind": template.kind,
            "start": len(prefix),
            "end": len(prefix) + len(value),
        }
        yield {
            "text": prefix + value + suffix,
            "labels": [label] if template.kind else [],
        }
