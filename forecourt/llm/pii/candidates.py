"""High-recall PII candidate generators and the features used to classify their matches.

The generators overlap intentionally: nine digits may be a candidate for both a phone number and a national id.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    size,
    split,
    transform,
    translate,
)

from forecourt.llm.expressions import record
from forecourt.llm.findings import prefilter_by_markers, find_regex_matches
from forecourt.llm.pii.boosting import NUM_BINS
from forecourt.llm.pii.formats import (
    DIGITS,
    EMAIL_LOCAL_PART,
    extract_digits,
    has_octets,
    is_card_number,
    is_iban,
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Regex-based candidate generator for one kind of PII.

    `cues` are context keywords that typically precede it. `marks` are optional prefilter substrings: any text with a
    match must contain at least one.
    """

    kind: str
    pattern: str
    cues: str
    marks: tuple[str, ...] = DIGITS

    def propose(self, text: Column) -> Column:
        """Return all matches, flagged `cued` if a cue closely precedes them and `announced` if no word intervenes."""

        def build_candidate(match: Column) -> Column:
            has_adjacent_cue = match["before"].rlike(
                rf"(?i)\b(?:{self.cues})[\s.,:]*\z"
            )
            return record(
                kind=self.kind,
                match=match,
                cued=_contains_keyword(match["before"], self.cues),
                announced=has_adjacent_cue,
            )

        return transform(find_regex_matches(text, self.pattern), build_candidate)


def _digit_groups_pattern(min_digits: int, max_digits: int, separator: str) -> str:
    """Build a regex that matches only complete digit groups, so adjacent numbers are never split mid-group."""
    return f"[0-9](?<![0-9]{{2}})(?:{separator}[0-9]){{{min_digits - 1},{max_digits - 1}}}(?![0-9])"


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

_TITLES = "Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_NAME_CUES = (
    f"{_TITLES}|Dear|Name|Name is|Patient|Signed|Signed by|Regards|Sincerely|Attn"
)
_CAPITALISED_WORD = r"\p{Lu}(?<!\p{L}.)(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_FIRST_NAME = rf"{_CAPITALISED_WORD}(?<!\b(?:{_NAME_CUES}))"
_ADDITIONAL_NAME = rf"(?:(?: \p{{Lu}}\.| van| von| de)? {_CAPITALISED_WORD})"

_ADDRESS_CUES = "address|lives at|ship to|deliver to|adresse|wohnt|habite|vive en"
_HOUSE_NUMBER = r"[0-9](?<![0-9]{2})[0-9]{0,4}+[a-z]?\b"
_STREET_NAME = rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{0,3}}+"
_FRENCH_STREET = "(?:rue|avenue|boulevard) (?:de la |des? |du )?"
STREET_WORD = (
    r"(?i)(?:\b(?:street|road|avenue|lane|drive|boulevard|rue|calle|avenida)"
    r"|\p{L} (?:st|rd|ave|blvd)$|straße|strasse|gasse|allee)\b"
)

_EMAIL = rf"{EMAIL_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)*+"
_IPV6 = r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+"
_TITLED_NAME = (
    rf"(?=\p{{Lu}})(?<=\b(?:{_TITLES})\.? ){_FIRST_NAME}{_ADDITIONAL_NAME}{{0,2}}+"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email", _EMAIL, "e-?mail|contact|write|correo", marks=("@", "[at", "(at")
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\[?\.\]?[0-9]++){3}",
        "ip|host|client|address|login",
    ),
    CandidateGenerator("ip", _IPV6, "ip|ipv6|host|client|address|login", marks=(":",)),
    CandidateGenerator(
        "card",
        _digit_groups_pattern(12, 19, "[ .-]?"),
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "phone",
        "[+(]?" + _digit_groups_pattern(7, 15, "[ ()./-]{0,2}+"),
        "phone|tel|call|mobile|cell|fax|telefon",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        "ssn|social security|taxpayer|national id",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?",
        "iban|account|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{1,4}+",
        "born|birth|birthday|dob|geboren|nacido",
    ),
    CandidateGenerator(
        "name", rf"{_FIRST_NAME}{_ADDITIONAL_NAME}{{1,2}}+", _NAME_CUES, marks=()
    ),
    CandidateGenerator(
        "name", _TITLED_NAME, _NAME_CUES, marks=tuple(_TITLES.split("|"))
    ),
    CandidateGenerator(
        "address", f"{_HOUSE_NUMBER} (?:{_FRENCH_STREET})?{_STREET_NAME}", _ADDRESS_CUES
    ),
    CandidateGenerator("address", f"{_STREET_NAME} {_HOUSE_NUMBER}", _ADDRESS_CUES),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

# Context keywords indicating that the following number is not PII.
NON_PII_CUES = "order|invoice|isbn|version|build|serial|tracking|sku|part|ticket|total|timestamp|released|updated"


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?i)\b(?:{keywords})\b")


def _count(pattern: str) -> Callable[[Column], Column]:
    return lambda match: regexp_count(match["value"], lit(pattern))


def _make_regex_feature(
    pattern: str, field: str = "value"
) -> Callable[[Column], Column]:
    return lambda match: match[field].rlike(pattern)


MATCH_FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda match: match["end"] - match["start"],
    "digits": _count("[0-9]"),
    "letters": _count("[A-Za-z]"),
    "digit_groups": _count("[0-9]+"),
    "first_group": lambda match: length(regexp_extract(match["value"], "[0-9]+", 0)),
    "last_group": lambda match: length(
        regexp_extract(reverse(match["value"]), "[0-9]+", 0)
    ),
    "distinct_digits": lambda match: size(
        array_distinct(split(extract_digits(match["value"]), ""))
    ),
    "dots": _count(r"\.|dot[\])]"),
    "dashes": _count("-"),
    "spaces": _count(" "),
    "colons": _count(":"),
    "brackets": _count(r"[\[(]"),
    "dialling_prefix": _make_regex_feature(r"^\(?[+0]"),
    "issuer_prefix": _make_regex_feature("^(?:4|5[1-5]|3[47]|6011)"),
    "ends_in_domain": _make_regex_feature(r"[.\])] ?[A-Za-z]{2,6}$"),
    "long_hex_group": _make_regex_feature("[0-9A-Fa-f]{3}:"),
    "street_word": _make_regex_feature(STREET_WORD),
    "card_checksum": lambda match: is_card_number(match["value"]),
    "iban_checksum": lambda match: is_iban(match["value"]),
    "octets": lambda match: has_octets(translate(match["value"], "[]", "")),
    "continues_before": _make_regex_feature(
        r"(?:[\p{L}\p{N}_]|[\p{L}\p{N}][./-]|[0-9] )\z", "before"
    ),
    "continues_after": _make_regex_feature(
        r"^(?:[\p{L}\p{N}_]|[./-][\p{L}\p{N}]|[ :][0-9])", "after"
    ),
    "amount_sign": _make_regex_feature(r"[$€£#] ?\z", "before"),
    "harmless_cue": lambda match: _contains_keyword(match["before"], NON_PII_CUES),
}
CUE_FEATURES = ("cued", "announced")
FEATURE_NAMES = (*KINDS, *CUE_FEATURES, *MATCH_FEATURES)


def candidates(text: Column) -> Column:
    """Return all PII candidates in `text` as structs of `kind`, `start`, `end` and `features` (FEATURE_NAMES order)."""

    def extract_features(candidate: Column) -> Column:
        kind = candidate["kind"]
        match = candidate["match"]
        values = [kind == known_kind for known_kind in KINDS] + [
            candidate[cue] for cue in CUE_FEATURES
        ]
        values += [feature_fn(match) for feature_fn in MATCH_FEATURES.values()]
        features = transform(
            array(*[v.cast("int") for v in values]),
            lambda v: least(v, lit(NUM_BINS - 1)),
        )
        return record(
            kind=kind, start=match["start"], end=match["end"], features=features
        )

    candidates_by_markers = defaultdict(list)
    for generator in CANDIDATE_GENERATORS:
        candidates_by_markers[generator.marks].append(generator.propose(text))
    prefiltered = [
        prefilter_by_markers(text, markers, concat(*arrays))
        for markers, arrays in candidates_by_markers.items()
    ]
    return transform(concat(*prefiltered), extract_features)
