"""PII type definitions: the candidate pattern and labeler rules for each type.

Patterns use possessive quantifiers and match only from the start of a run of their characters, so they take linear
time and constant stack space regardless of run length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    when,
)

from tracklight.llm.texts import let

# Common top-level domains.
_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org pl ru se uk us"
# Calling codes of populous countries.
_CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 57 61 62 63 81 82 84 86 90 91 92 234 880"
# Issuer prefixes of the major card networks.
_CARD_ISSUERS = "4 22 23 24 25 26 27 34 35 36 37 51 52 53 54 55 62 65 6011"
# Access key prefixes used by well-known services.
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- npm_ pypi- sk- sk_live_ xoxb- xoxp-"
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Francisco François Hans
    Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda
    Lisa Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Monika Nathalie Patricia Paul Pedro Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""

_MAIL_CUES = "address contact correo courriel e-mail email mail reach write"
_PHONE_CUES = (
    "call cell dial fax mobile móvil phone tel telefon teléfono telephone téléphone"
)
# Context words indicating that the following number or code is not PII.
COUNTER_CUES = "build checksum commit hash invoice isbn md5 model order part release revision serial sha sku version"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type.

    ``pattern`` extracts candidate spans from texts that match ``trigger``. The other fields configure the labelers.
    A span of a *base* type is PII if and only if it passes ``is_well_formed``; other types go through the classifier.
    A valid format counts as positive evidence only if ``is_distinctive`` is set.
    """

    name: str
    pattern: str
    trigger: str
    is_well_formed: Callable[[Column], Column]
    gazetteer: str | None
    cues: str
    is_base: bool = False
    is_distinctive: bool = True


def any_of(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index_from_right: Column) -> Column:
        return (
            when(index_from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(
            regexp_extract_all(reverse(digits), lit("."), 0), to_luhn_term
        )
        return length(digits).between(13, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(value), is_valid)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_DIGIT = "[0-9]"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_BRACKETED_AT = r"[\[({](?i:at)[\])}]"
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"

PII_TYPES = (
    PiiKind(
        "email",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        is_well_formed=lambda value: lit(True),
        gazetteer=rf"(?i)\.{any_of(_DOMAINS)}$",
        cues=_MAIL_CUES,
        is_base=True,
    ),
    PiiKind(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=_DIGIT,
        is_well_formed=_make_regex_validator(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
        ),
        gazetteer=None,
        cues="address client host ip login server",
        is_base=True,
    ),
    PiiKind(
        "card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        trigger=_DIGIT,
        is_well_formed=_is_card_number,
        gazetteer=rf"^{any_of(_CARD_ISSUERS)}.{{9}}",
        cues="amex card carte credit karte mastercard tarjeta visa",
        is_base=True,
    ),
    PiiKind(
        "phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger=_DIGIT,
        is_well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        gazetteer=rf"^\+{any_of(_CALLING_CODES)}",
        cues=_PHONE_CUES,
        is_base=True,
    ),
    PiiKind(
        "spelled_email",
        pattern=(
            rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?{_BRACKETED_AT} ?[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT_PATTERN}[A-Za-z0-9-]++)++"
        ),
        trigger=_BRACKETED_AT,
        is_well_formed=_make_regex_validator("[A-Za-z]{2}$"),
        gazetteer=rf"(?i)\b{any_of(_DOMAINS)}$",
        cues=_MAIL_CUES,
    ),
    PiiKind(
        "local_phone",
        pattern=r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        trigger=_DIGIT,
        is_well_formed=_make_regex_validator(
            r"^(?:\(|0|[2-9][0-9]{2}[.-][0-9]{3}[.-])"
        ),
        gazetteer=None,
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        pattern=r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger=_DIGIT,
        is_well_formed=_make_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        gazetteer=None,
        cues="security ssn taxpayer",
    ),
    PiiKind(
        "secret",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        trigger=_DIGIT,
        is_well_formed=_make_regex_validator("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        gazetteer=rf"^{any_of(_KEY_PREFIXES)}.{{12}}",
        cues="apikey bearer contraseña key passe passwd password passwort pwd secret token",
        is_distinctive=False,
    ),
    PiiKind(
        "name",
        pattern=r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++ \p{Lu}\p{Ll}++(?![\p{L}\p{N}]| \p{Lu}\p{Ll})",
        trigger=" ",
        is_well_formed=_make_regex_validator(r"^\S{2,20} \S{2,30}$"),
        gazetteer=f"^{any_of(_GIVEN_NAMES)} ",
        cues="dr frau herr madame monsieur mr mrs ms name prof señor señora signed sincerely",
        is_distinctive=False,
    ),
)

BASE_PII_TYPES = tuple(kind.name for kind in PII_TYPES if kind.is_base)
