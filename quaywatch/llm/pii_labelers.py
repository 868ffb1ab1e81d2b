"""PII detection rules: validated patterns, candidate patterns, and the labelers that vote on candidates.

Conditions are SQL predicates over `span.value` (the matched text) and `span.before` (the preceding context).
Patterns use possessive quantifiers and match only from the start of a run, to limit recursion and backtracking.
"""

from __future__ import annotations

from typing import NamedTuple

from quaywatch.llm.rows import let


class ValidatedPattern(NamedTuple):
    """A regex whose matches are treated as PII if they pass a SQL validation check."""

    pattern: str
    check: str


class Labeler(NamedTuple):
    """A labeling function for one candidate kind. Votes +1 (PII) or -1 if its condition holds, otherwise abstains.

    `reliability` is a hand-picked prior for its accuracy, which is re-estimated from the corpus.
    """

    kind: str
    family: str
    name: str
    vote: int
    reliability: float
    condition: str


def _full_match_sql(pattern: str) -> str:
    return f"span.value RLIKE r'^(?:{pattern})$'"


def _preceded_by_sql(keywords: str) -> str:
    return rf"span.before RLIKE r'(?iU)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?: (?:is|no|number|at))?\W{{1,6}}\z'"


def _in_list_sql(value: str, entries: str) -> str:
    return f"{value} IN ({', '.join(map(repr, entries.split()))})"


_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SUM = (
    "aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(if(place % 2 = 1,"
    " substr(digits, -place, 1), translate(substr(digits, -place, 1), '0123456789', '0246813579'))))"
)

VALIDATED_PATTERNS = {
    "email": ValidatedPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": ValidatedPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(span.value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": ValidatedPattern(
        r"[0-9](?:[\x20-]?[0-9])++",
        let(
            f"length(digits) BETWEEN 12 AND 19 AND {_LUHN_SUM} % 10 = 0", digits=_DIGITS
        ),
    ),
    "phone": ValidatedPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
}

# Gazetteers for English, French, German and Spanish text.
TITLES = "Mr Mrs Ms Miss Dr Prof Dear Madame Monsieur Mme Herr Frau Señor Señora Sr Sra"
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emily
    Emma Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan
    Julia Jürgen Karen Klaus Laura Linda Louis Lucía Manuel Margaret Maria María Marie Mary Michael Michel
    Miguel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer García González Hoffmann
    Johnson Jones Laurent Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez
    Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber Williams Wilson
"""
INSTITUTION_WORDS = "Airport Bank College Company Foundation Hospital Institute License Museum Press School University"
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way"
)
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- sk_live_ xoxb- xoxp-"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
EMAIL_TLDS = "com de edu es fr gov io net org uk"

_NAME = r"\p{Lu}\p{Ll}{1,24}+"
_NO_TITLE = rf"(?=\p{{Lu}})(?!(?:{'|'.join(TITLES.split())})\b)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# Earlier kinds take precedence when several match at the same position.
CANDIDATE_PATTERNS = {
    "person": rf"{_NO_TITLE}{_NAME} {_NO_TITLE}{_NAME}(?! {_NAME})",
    "address": rf"[0-9]{{1,5}}(?: {_NAME}){{2,4}}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "number": r"\(?[0-9](?:[ )./-]{0,2}+[0-9]){6,30}+",
    "contact": rf"[\w.]{{1,64}}+ ?[\[(]at[\])] ?[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
    "secret": r"(?=[A-Za-z_+/-]{0,64}+[0-9])(?=[0-9_+/-]{0,64}+[A-Za-z])[\w+/-]{6,}+",
}
# The first lookahead skips most words early: a lowercase word followed by another word is never a candidate.
COMBINED_CANDIDATE_PATTERN = rf"(?<![\w+/\p{{L}}-])(?!\p{{Ll}}++[,.]? \p{{L}})(?:{'|'.join(CANDIDATE_PATTERNS.values())})(?![\w\p{{L}}])"

_FIRST_WORD = "substring_index(span.value, ' ', 1)"
_LAST_WORD = "substring_index(span.value, ' ', -1)"
_GIVEN = _in_list_sql(_FIRST_WORD, GIVEN_NAMES)
_FAMILY = _in_list_sql(_LAST_WORD, FAMILY_NAMES)
_HAS_STREET_SUFFIX = _in_list_sql(_LAST_WORD, STREET_WORDS)
_HAS_IBAN_COUNTRY = _in_list_sql("left(span.value, 2)", IBAN_COUNTRIES)
_ID_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
_PHONE_PATTERN = (
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
)
_RANDOM_TOKEN_PATTERN = r"[0-9A-Fa-f]{32,}|(?=.*[a-z][A-Z])(?=.*[0-9][A-Za-z]).{24,}"
_HAS_TECHNICAL_CONTEXT = _preceded_by_sql(
    "build checksum commit digest doi hash invoice isbn md5 order revision sha1 sha256 version"
)

LABELERS = (
    Labeler("person", "gazetteer", "given_name", 1, 0.85, _GIVEN),
    Labeler("person", "gazetteer", "family_name", 1, 0.8, _FAMILY),
    Labeler(
        "person", "gazetteer", "unknown_name", -1, 0.8, f"NOT ({_GIVEN} OR {_FAMILY})"
    ),
    Labeler(
        "person",
        "gazetteer",
        "institution",
        -1,
        0.95,
        _in_list_sql(_LAST_WORD, INSTITUTION_WORDS),
    ),
    Labeler(
        "person", "context", "title", 1, 0.97, _preceded_by_sql(f"{TITLES} name signed")
    ),
    Labeler("address", "gazetteer", "street_word", 1, 0.9, _HAS_STREET_SUFFIX),
    Labeler(
        "address", "gazetteer", "no_street_word", -1, 0.8, f"NOT {_HAS_STREET_SUFFIX}"
    ),
    Labeler(
        "address",
        "context",
        "residence",
        1,
        0.95,
        _preceded_by_sql("address adresse dirección lives resides"),
    ),
    Labeler("account", "gazetteer", "bank_country", 1, 0.85, _HAS_IBAN_COUNTRY),
    Labeler(
        "account", "gazetteer", "no_bank_country", -1, 0.8, f"NOT {_HAS_IBAN_COUNTRY}"
    ),
    Labeler(
        "account",
        "context",
        "banking",
        1,
        0.97,
        _preceded_by_sql("account compte cuenta iban konto"),
    ),
    Labeler("number", "regex", "national_id", 1, 0.85, _full_match_sql(_ID_PATTERN)),
    Labeler("number", "regex", "local_phone", 1, 0.85, _full_match_sql(_PHONE_PATTERN)),
    Labeler(
        "number",
        "regex",
        "no_layout",
        -1,
        0.8,
        f"NOT {_full_match_sql(f'{_ID_PATTERN}|{_PHONE_PATTERN}')}",
    ),
    Labeler(
        "number",
        "regex",
        "date",
        -1,
        0.9,
        _full_match_sql(r"[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4}"),
    ),
    Labeler(
        "number",
        "context",
        "calling",
        1,
        0.97,
        _preceded_by_sql("call fax mobile phone tel telefon teléfono téléphone"),
    ),
    Labeler(
        "number",
        "context",
        "papers",
        1,
        0.97,
        _preceded_by_sql("account card dni passport ssn"),
    ),
    Labeler("number", "context", "technical_number", -1, 0.95, _HAS_TECHNICAL_CONTEXT),
    Labeler(
        "contact", "regex", "spelled_dot", 1, 0.9, _full_match_sql(r".*[\[(]dot[\])].*")
    ),
    Labeler(
        "contact",
        "gazetteer",
        "mail_ending",
        1,
        0.9,
        _full_match_sql(rf".*\b(?:{'|'.join(EMAIL_TLDS.split())})"),
    ),
    Labeler(
        "contact",
        "context",
        "writing",
        1,
        0.9,
        _preceded_by_sql("contact correo courriel email mail"),
    ),
    Labeler(
        "secret", "regex", "long_random", 1, 0.7, _full_match_sql(_RANDOM_TOKEN_PATTERN)
    ),
    Labeler("secret", "regex", "short_code", -1, 0.8, _full_match_sql(".{1,15}")),
    Labeler(
        "secret",
        "regex",
        "joined_words",
        -1,
        0.8,
        _full_match_sql(r"(?:(?:[A-Za-z]++[0-9]{0,4}+|[0-9]++)(?:[_/+-]|\z))++"),
    ),
    Labeler(
        "secret",
        "gazetteer",
        "key_prefix",
        1,
        0.97,
        _full_match_sql(f"(?:{'|'.join(KEY_PREFIXES.split())}).{{12,}}"),
    ),
    Labeler(
        "secret",
        "context",
        "credential",
        1,
        0.97,
        _preceded_by_sql("bearer key passwd password pwd secret token"),
    ),
    Labeler("secret", "context", "technical_code", -1, 0.95, _HAS_TECHNICAL_CONTEXT),
)

# Shape features that the span classifier uses in addition to the labeler votes.
SHAPES = {
    "any": "true",
    "long": "length(span.value) >= 16",
    "has_capital": _full_match_sql(r".*\p{Lu}.*"),
    "has_separator": _full_match_sql(r".*[ ./_-].*"),
    "assigned": r"span.before RLIKE r'[=:]\W{0,3}\z'",
}
