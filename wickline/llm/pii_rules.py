"""PII detection rules: high-confidence base patterns, candidate patterns, and labeling functions for the candidates.

All quantifiers in the patterns are possessive or bounded, and matches begin only at the start of a character run.
Matching a megabyte of digits or letters therefore takes linear time and does not overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.spans import bind_once


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return bind_once(
        _extract_digits(value),
        lambda digits: F.when(F.length(digits).between(16, 19), _passes_luhn(digits)),
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class BaseRule:
    """A rule whose valid `pattern` matches are always PII. `needs` is a prefilter that skips texts that cannot match."""

    pattern: str
    needs: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


BASE_RULES = {
    "email": BaseRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    "ip": BaseRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda text: text.contains("."),
        _is_ipv4_address,
    ),
    "card": BaseRule(
        r"[0-9](?:[ -]?[0-9])++", lambda text: text.isNotNull(), _is_card_number
    ),
    "phone": BaseRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# Gazetteers: common given names and surnames, street suffixes, and capitalised words that are not person names.
GIVEN_NAMES = """Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Daniel David Elena Elizabeth Emily
    Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura
    Linda Luis Manuel Maria Marie Mark Mary María Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter
    Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang""".split()
SURNAMES = """Anderson Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer Garcia García González
    Jackson Johnson Jones Khan Kim Kumar Lee Lopez López Martin Martinez Martínez Meyer Miller Moore Moreau Müller
    Nguyen Patel Pérez Rodriguez Rodríguez Rossi Schmidt Schneider Silva Singh Smith Sánchez Taylor Wagner Wang Weber
    Williams Wilson Zhang""".split()
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
TITLES = "Contact Dear Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
FUNCTION_WORDS = """An And As At By Das Der Die El En Et For From In Is It La Le Les Los Of On The This To Un Und
    With""".split()
NON_PERSON_WORDS = """Apache Bank City College Commons Company Corporation County Foundation General Inc Institute
    International License Ltd National New North Public River San Software South State States United University
    Version""".split()

# Patterns for potential PII. If several match at the same position, the first takes precedence.
CANDIDATE_PATTERNS = {
    "account": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "telephone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{10,11}",
    "identity": r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{7,9}[A-Z]?",
    "birthdate": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "address": r"[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
    "name": rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?!(?:{'|'.join(TITLES + FUNCTION_WORDS)}) )"
    r"\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}",
    "secret": r"(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{8,}+|AKIA[A-Z]{16}",
}
CANDIDATE_REGEX = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(CANDIDATE_PATTERNS.values())})(?![\p{{L}}\p{{N}}_])"

# Official formats, and the published prefixes of card issuers and of access keys.
_STRICT_FORMATS = {
    "iban": r"^(?:DE(?: ?[0-9]){20}|ES(?: ?[0-9]){22}|(?:FR|IT)(?: ?\w){25}|(?:GB|IE)(?: ?\w){20}|NL(?: ?\w){16})$",
    "telephone": r"^(?:\+|\(?[2-9][0-9]{2}[) .-]+[2-9][0-9]{2}[ .-][0-9]{4}$)",
    "identity": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "secret": r"^\w{16,128}$",
}
_NON_PII_FORMATS = {
    "telephone": r"^(?:1[0-9]{9}|[0-9]{2,3}(?:[ .][0-9]{3}){2})$|0000$",
    "identity": r"000$|^(?:19|20)[0-9]{2}[01][0-9][0-3][0-9]$",
    "address": r"^(?:19|20)[0-9]{2} ",
    "name": r"(?:^| )(\S+) \1(?: |$)",
}
_KNOWN_PREFIXES = {
    "account": r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6011|65)",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "telephone": r"^\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)",
    "name": rf"^(?:{'|'.join(GIVEN_NAMES)}) ",
    "secret": r"^(?:AKIA|ASIA|AIza|ghp_|gho_|github_pat_|hf_|sk_live_)",
}
_KNOWN_SUFFIXES = {
    "address": rf" (?:{'|'.join(STREET_SUFFIXES)})$",
    "name": rf" (?:{'|'.join(SURNAMES)})$",
}
_NON_PERSON_PATTERNS = {
    "name": rf"(?:^| )(?:{'|'.join(NON_PERSON_WORDS + STREET_SUFFIXES + FUNCTION_WORDS)})(?: |$)"
}

# Context keywords that precede each kind of PII, keywords that precede non-PII values, and units that follow a quantity.
_CONTEXT_KEYWORDS = {
    "account": "account|amex|card|carte|karte|mastercard|tarjeta|visa",
    "iban": "account|compte|cuenta|iban|konto",
    "telephone": "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
    "identity": "dni|licen[cs]e|passport|social security|ssn|tax id",
    "birthdate": "birth|birthday|born|dob|geboren|nacid[oa]|née?",
    "address": "address|adresse|deliver|dirección|lives?|resides?|ship",
    "name": "|".join(
        [*TITLES, "author", "name", "patient", "regards", "signed", "sincerely"]
    ),
    "secret": "api_?key|bearer|contraseña|key|mot de passe|passw(?:or)?[dt]|pwd|secret|token",
}
_NON_PII_KEYWORDS = "build|checksum|commit|doi|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|ticket|tracking|version"
_UNITS = "bytes|dollars|euros|inhabitants|kg|km|miles|people|times|units|usd|views"


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Check whether the field matches the pattern for the span's kind. Return null if the kind has no pattern."""
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _keyword_context_pattern(keywords: str) -> str:
    """Build a regex that matches a keyword followed by at most two short words, such as "number is"."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})\P{{L}}*+(?:\p{{L}}{{1,6}}+\P{{L}}++){{0,2}}$"


def _checksum_vote(span: Column) -> Column:
    return F.when(
        span["kind"] == "account",
        F.when(_passes_luhn(_extract_digits(span["value"])), 1).otherwise(-1),
    )


# Each labeling function returns 1 for PII, -1 for non-PII, or null to abstain.
LABELING_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_format": lambda span: F.when(
        _matches_kind_pattern(span, "value", _STRICT_FORMATS), 1
    ),
    "regex_checksum": _checksum_vote,
    "regex_harmless_format": lambda span: F.when(
        _matches_kind_pattern(span, "value", _NON_PII_FORMATS), -1
    ),
    "gazetteer_start": lambda span: F.when(
        _matches_kind_pattern(span, "value", _KNOWN_PREFIXES), 1
    ),
    "gazetteer_end": lambda span: F.when(
        _matches_kind_pattern(span, "value", _KNOWN_SUFFIXES), 1
    ),
    "gazetteer_thing": lambda span: F.when(
        _matches_kind_pattern(span, "value", _NON_PERSON_PATTERNS), -1
    ),
    "context_cue": lambda span: F.when(
        _matches_kind_pattern(
            span,
            "before",
            {k: _keyword_context_pattern(v) for k, v in _CONTEXT_KEYWORDS.items()},
        ),
        1,
    ),
    "context_harmless_cue": lambda span: F.when(
        span["before"].rlike(_keyword_context_pattern(_NON_PII_KEYWORDS)), -1
    ),
    "context_unit": lambda span: F.when(
        span["after"].rlike(rf"(?i)^ ?(?:%|(?:{_UNITS})\b)"), -1
    ),
}

# Features beyond the votes and the kind, so the classifier can score spans on which all labeling functions abstain.
BINARY_FEATURES: dict[str, Callable[[Column], Column]] = {
    "assigned": lambda span: span["before"].rlike(r"[=:] ?[\"']?$"),
    "long": lambda span: F.length(span["value"]) >= 16,
    "grouped": lambda span: span["value"].rlike("[0-9][ ().-]+[0-9]"),
    "opens_sentence": lambda span: span["before"].rlike(r"(?:^|[.!?]\s|\n)\z"),
}
