"""PII type definitions: candidate patterns, validators, gazetteers and context cues."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from weirhouse.functions.binding import let

Test = Callable[[Column], Column]

# Gazetteers: common given names, street types, email providers, and terms that indicate a role account or institution.
GIVEN_NAMES = """alice amanda ana andrew anna anthony antonio barbara bob carlos carmen charles christopher claire
    daniel david elizabeth emily emma francisco george hans isabel jacques james jane javier jean jennifer jessica john
    jose josé joseph juan julia karen klaus laura linda lisa lucas luis manuel maria maría marie mary matthew michael
    michel mohammed monika nancy nicolas olivia patricia paul peter pierre richard robert sabine sarah sophie stefan
    steven susan thomas ursula william wolfgang"""
STREET_TYPES = (
    "street st avenue ave road rd boulevard blvd lane drive court square terrace way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex"
ROLE_ACCOUNTS = "admin info noreply postmaster sales support webmaster"
INSTITUTIONS = "airport bank college company foundation hospital inc institute license ltd street university"

# Context cues that precede a person's name, and cues that precede a non-personal number or identifier.
TITLES = "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
IMPERSONAL_CUES = (
    "build chapter invoice isbn order page release section serial sku ticket version"
)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. Word lists are lowercase and whitespace-separated."""

    name: str
    pattern: str
    """Candidate regex. Possessive quantifiers avoid stack growth and backtracking on long matches."""
    needs: str
    """Prefilter regex for a single character that every candidate contains, so most texts skip the full search."""
    cues: str
    well_formed: Test | None = None
    certain: bool = False
    """Whether a well-formed candidate is always treated as PII, regardless of other votes."""
    listed: str = ""
    excluded: str = ""


def build_word_pattern(words: str) -> str:
    """Build a case-insensitive regex that matches any of ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), compute_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _is(pattern: str) -> Test:
    return lambda value: value.rlike(f"^(?:{pattern})$")


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel email mail mailto write",
        well_formed=lambda value: lit(True),
        certain=True,
        listed=MAIL_PROVIDERS,
        excluded=ROLE_ACCOUNTS,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        cues="address client host ip login",
        well_formed=_is(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        cues="amex card carte karte mastercard tarjeta visa",
        well_formed=_is_card,
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    PiiType(
        "telephone",
        r"(?<![0-9+(])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        needs="[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda value: when(
            _is(r"\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[.-][0-9]{4}")(value), True
        ),
    ),
    PiiType(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        cues="security ssn taxpayer",
        well_formed=_is("(?!000|666|9)...-(?!00)..-(?!0000)...."),
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3}\b)?",
        needs="[0-9]",
        cues="account compte cuenta iban konto",
        well_formed=_is_iban,
    ),
    PiiType(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs="[0-9]",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PiiType(
        "address",
        rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}",
        needs="[0-9]",
        cues="address adresse dirección lives resides",
        listed=STREET_TYPES,
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?!{build_word_pattern(TITLES)}){_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,2}}",
        needs=" ",
        cues=f"{TITLES} name nom nombre patient signed",
        listed=GIVEN_NAMES,
        excluded=INSTITUTIONS,
    ),
)
