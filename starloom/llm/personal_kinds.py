"""PII entity types: the patterns that detect candidates and the signals labeling functions use.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and
avoid stack overflows on very long words and numbers; they do not change what is matched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Test = Callable[[Column], Column]

# Gazetteers, each written as a regex alternation.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ch|at|ca|us|au|in|br|jp"
)
CARD_ISSUER_PREFIXES = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|64[4-9]|65"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|[ps]k_live_|sk-|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Alice|Andrew|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Claire|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|François|Isabel|Jacques|James|Javier|Jennifer|Jessica|John|José|"
    "Joseph|Juan|Julia|Jürgen|Klaus|Linda|Lucía|Luis|Lukas|Manuel|Maria|María|Marie|Mary|Michael|"
    "Miguel|Mohammed|Monika|Nicolas|Olivia|Patricia|Paul|Pedro|Peter|Pierre|Priya|Richard|Robert|"
    "Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
PLACE_WORDS = (
    "Airport|Avenue|Bridge|Church|College|Hospital|Hotel|Park|Road|Street|University"
)

# Context words before a span that indicate a person, and those that indicate non-personal data.
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora"
IMPERSONAL_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|saint|serial|sha|sku|tracking|version"

_CARD_CUES = "account|amex|card|carte|credit|debit|karte|konto|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|tél|telefon|teléfono|telephone|téléphone"
_CARD_FORMAT_PATTERN = r"[0-9]{4}([ -][0-9]{3,6}){2,4}"
_DIGIT_RUN_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_SECRET_HINT_PATTERN = "[0-9]|A[KS]IA"
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+(?!\p{L})"


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII span.

    Candidates are the leftmost, non-overlapping matches of ``pattern`` that satisfy ``admits``.
    ``needs`` is a prefilter: texts that do not match it are skipped. If ``certain`` is set, every
    candidate is PII regardless of the votes. The other fields configure the labeling functions,
    which abstain when their field is unset: full-match patterns for format (``well_formed``,
    ``ill_formed``) and gazetteer lookups (``listed``, ``excluded``), a ``checksum``, and the
    ``cues`` that may precede a span. If ``wants_cue`` is set, a missing cue is negative evidence.
    """

    name: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    admits: Test | None = None
    certain: bool = False
    well_formed: str | None = None
    ill_formed: str | None = None
    checksum: Test | None = None
    listed: str | None = None
    excluded: str | None = None
    wants_cue: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_between(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return _digit_count_between(16, 19)(value) & _passes_luhn(value)


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|correo|courriel|email|mail|mailto|write",
        needs="@",
        certain=True,
        well_formed=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        listed=rf"(?i).*\.({TOP_LEVEL_DOMAINS})",
        excluded=r"(?i)(admin|info|no-?reply|postmaster|sales|support|webmaster)@.*",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|login",
        admits=_is_ipv4_address,
        certain=True,
        well_formed=r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}",
        ill_formed=r"[0-9](\.[0-9]){3}",
        excluded=r"(0|10|127|192\.168|255)\..*",
    ),
    EntityType(
        "card",
        _DIGIT_RUN_PATTERN,
        cues=_CARD_CUES,
        admits=_is_card_number,
        certain=True,
        well_formed=_CARD_FORMAT_PATTERN,
        checksum=_passes_luhn,
        listed=f"({CARD_ISSUER_PREFIXES}).*",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        admits=_digit_count_between(8, 15),
        certain=True,
        well_formed=r"\+[1-9][0-9]*+( ?\([0-9]++\))?([ .-]?[0-9]++)*",
        listed=rf"\+({CALLING_CODES}).*",
    ),
    EntityType(
        "account",
        _DIGIT_RUN_PATTERN,
        cues=_CARD_CUES,
        admits=lambda value: _digit_count_between(13, 19)(value)
        & ~_is_card_number(value),
        well_formed=_CARD_FORMAT_PATTERN,
        checksum=_passes_luhn,
        listed=f"({CARD_ISSUER_PREFIXES}).*",
        excluded=f"(?!{CARD_ISSUER_PREFIXES}).*",
        wants_cue=True,
    ),
    EntityType(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues=_PHONE_CUES,
        well_formed=r"\(?[2-9][0-9]{2}(\) ?|[.-])[0-9]{3}[.-][0-9]{4}",
        ill_formed=r"\(?[01].*",
        excluded=r"\(?8(00|33|44|55|66|77|88).*",
    ),
    EntityType(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues="insurance|security|ssn|taxpayer",
        well_formed=r"[0-9-]+",
        ill_formed=r"(000|666|9..)-.*|...-00-.*|.*-0000",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])[\w-]{16,200}+(?![\w@-])",
        cues="apikey|auth|bearer|key|passwd|password|pwd|secret|token",
        needs=_SECRET_HINT_PATTERN,
        admits=lambda value: value.rlike(_SECRET_HINT_PATTERN)
        & value.rlike("[A-Za-z]"),
        well_formed=r"[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,5}[_-][\w-]{20,}",
        listed=f"({KEY_PREFIXES}).*",
        wants_cue=True,
    ),
    EntityType(
        "name",
        rf"(?=[A-Z]\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})"
        rf"(?:{GIVEN_NAMES}|(?<=(?:{TITLES})\.? ){_CAPITALISED_WORD_PATTERN})(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        cues=f"{TITLES}|dear|name|named|regards|signed",
        needs="[A-Z]",
        ill_formed=r"(\S+) \1.*",
        listed=f"({GIVEN_NAMES}) .*",
        excluded=f".* ({PLACE_WORDS})",
    ),
)
