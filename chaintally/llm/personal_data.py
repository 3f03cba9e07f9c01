"""Java regular expressions and column functions for detecting personal data (PII) in text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria "
        "María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie "
        "Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George "
        "Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Lucas Luis "
        "Manuel Matthew Michael Miguel Nicolas Oliver Paul Peter Pierre Richard Robert Stefan "
        "Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей Юрий",
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Honorifics in English, German, French, Spanish, Russian and Greek, by gender.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа Κυρία",
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин Κύριος",
    "any": "Dr Prof",
}
# Self-introduction phrases in English, German, French, Spanish and Russian.
NAME_INTRODUCTION = "[Mm]y name is|[Ii]ch heiße|m['’]appelle|[Mm]e llamo|[Мм]еня зовут"
# Lower-case particles in family names.
_PARTICLE = "da|de|del|den|der|di|du|la|van|von"
# Street types, and the articles that can follow them.
_ENGLISH_STREET = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"
_SPANISH_STREET = "Avenida|Calle|Paseo|Plaza"
_SPANISH_ARTICLE = "de las|de los|de la|del|de"
GERMAN_STREET = "allee|gasse|platz|straße|strasse|str|weg"
FRENCH_STREET = "allée|avenue|boulevard|chemin|impasse|quai|rue"
FRENCH_ARTICLE = "de la|des|de|du"


class PiiPattern(NamedTuple):
    """One format of a ``kind`` of PII. ``value`` is sensitive; the context around it is preserved."""

    kind: str
    value: str
    before: str = ""
    after: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = r"(?<!\p{L})(?:O['’]|Ma?c)?\p{Lu}\p{Ll}[\p{Ll}\p{M}]*+(?!\p{L})"
_CAPITALS = r"(?<!\p{L})\p{Lu}{2,}+(?!\p{L})"
_PLACE_NAME = f"{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}"
# A house number must not match inside a longer number or an email address, which it would split.
_NUMBER_BEFORE = r"(?<!\d[.,:])\d{1,5}+[A-Za-z]?"
_NUMBER_AFTER = r"\d{1,3}+(?:-\d{1,3}+)?+[a-z]?+(?![.,:-]\w|[\w.%+-]{0,128}+@)"
_PASSWORD_LABEL = "(?i:passphrase|password|passwd|pwd)"
_KEY_LABEL = "(?i:(?:api|access|secret|private)[_-]?key|secret|token)"
_ASSIGNMENT = r"""["']?[ \t]{0,4}[:=][ \t]*+"""
_UNQUOTED = r"""[^\s"',;]"""
# Key labels are often followed by prose, so require 16+ characters, or 8+ including a digit.
_KEY = rf"(?={_UNQUOTED}{{16}}|{_UNQUOTED}{{0,15}}\d){_UNQUOTED}{{8,}}+"
_MAILBOX = r"[\p{L}\p{M}\p{N}._%+-]"

# If two patterns match at the same position, the first listed takes precedence. Quantifiers are
# bounded, or possessive and tried once per run of characters, so matching takes linear time and
# little stack space.
PII_PATTERNS = [
    PiiPattern(
        "email",
        rf"(?:(?<!{_MAILBOX}){_MAILBOX}++|(?<!\p{{L}}){_MAILBOX}{{1,128}}+)"
        r"@(?:[\p{L}\p{N}-]++\.){1,127}",
        after=r"\p{L}{2,}+",
    ),
    *(
        PiiPattern(
            "password",
            rf"[^\s{quote}][^\n{quote}]*+",
            before=f"(?:{_PASSWORD_LABEL}|{_KEY_LABEL}){_ASSIGNMENT}{quote}",
            after=quote,
        )
        for quote in "\"'"
    ),
    PiiPattern(
        "password",
        f"{_UNQUOTED}++",
        before=f"{_PASSWORD_LABEL}{_ASSIGNMENT}(?!= )[\"']?",
    ),
    PiiPattern("password", _KEY, before=f"{_KEY_LABEL}{_ASSIGNMENT}[\"']?"),
    PiiPattern("secret", _KEY, before="Bearer "),
    PiiPattern(
        "secret",
        r"[\w-]{16,}+",
        before="AKIA|AIza|gh[pousr]_|sk-|[sr]k_live_|xox[abprs]-",
    ),
    PiiPattern(
        "secret",
        r"\s*+[\w+/][\w+/=\s]{15,}+",
        before="-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    PiiPattern(
        "secret",
        r"(?:(?<![\w-]eyJ)[\w-]{8,}+|[\w-]{8,2000}+)\.[\w-]{8,}+\.[\w-]{8,}+",
        before="eyJ",
    ),
    PiiPattern(
        "secret",
        r"[\w.%+-]*+:[^\s/@]++@[\w-]++(?:\.[\w-]++)*+",
        before="[a-z][a-z0-9+]{1,24}+://",
    ),
    PiiPattern("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
    PiiPattern("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    PiiPattern("ipv6", f"(?:{_HEXTET}:){{7}}{_HEXTET}"),
    PiiPattern(
        "ipv6", rf"(?=[A-Fa-f:]{{0,38}}\d)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}"
    ),
    PiiPattern("mac", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    PiiPattern(
        "card", r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})"
    ),
    PiiPattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    PiiPattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", before=r"(?:\+1[ .-]?)?"
    ),
    PiiPattern(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
        before=r"\+(?:[17]|\d\d\d??)[ .-]?",
    ),
    PiiPattern(
        "phone",
        r"(?<!\d[.,:/-])(?!\d\d[./-]\d\d[./-]\d{4})(?=0[1-9](?:[ ./-]?\d){7})"
        r"0\d{1,4}[ ./-]\d(?:[ .-]?\d){4,9}",
    ),
    PiiPattern(
        "street", f"{_NUMBER_BEFORE} {_PLACE_NAME}", after=f" (?:{_ENGLISH_STREET})"
    ),
    PiiPattern(
        "street",
        f"{_NUMBER_BEFORE},? (?iu:{FRENCH_STREET}) (?:(?:{FRENCH_ARTICLE}) )?{_PLACE_NAME}",
    ),
    PiiPattern(
        "street",
        rf"\p{{Lu}}[\p{{L}}-]{{2,40}}(?iu:{GERMAN_STREET})(?:(?<=tr)\.)? {_NUMBER_AFTER}",
    ),
    PiiPattern(
        "street",
        f"{_PLACE_NAME},? {_NUMBER_AFTER}",
        before=f"(?:{_SPANISH_STREET}) (?:(?:{_SPANISH_ARTICLE}) )?",
    ),
]

_START = "(?<![A-Za-z0-9])"
_END = "(?![A-Za-z0-9])"
_TITLE = "|".join(" ".join(TITLES.values()).split())
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())

# A word that could be part of a name, and the separator between two such words, including initials.
WORD = f"(?:{_CAPITALISED}|{_CAPITALS})"
NAME_GAP = rf"[ -](?:\p{{Lu}}\. ?){{0,4}}(?:(?:{_PARTICLE}) ){{0,2}}"
# A cheap lookahead that rejects most words before the remaining checks run.
_BEFORE_A_NAME = (
    rf"(?=(?:O['’])?[\p{{L}}\p{{M}}]++\.?[ -](?:\p{{Lu}}|(?:{_PARTICLE}) ))"
)
# Two or more name words, or one after an introduction. All-caps runs are too common to count on
# their own, so they must start with a title or a given name.
POSSIBLE_NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_BEFORE_A_NAME}(?:{_CAPITALISED}|(?iu:{_TITLE})\."
    f"|(?={_CAPITALS} )(?iu:{_TITLE}|{_GIVEN_NAME}))(?:{NAME_GAP}{WORD})++"
    rf"|(?<=\p{{Ll}} )(?<=(?:{NAME_INTRODUCTION}) ){WORD})"
    rf"(?:(?<=(?iu:{_TITLE}))\.(?:{NAME_GAP}{WORD})++)*+"
)
_STRUCTURED = "|".join(f"(?:{p.before})(?:{p.value}){p.after}" for p in PII_PATTERNS)
# Most words are just letters followed by a space. Such a word can start a PII pattern only if it
# is listed here, or is followed by a number or an assignment.
_OPENER = f"(?:Bearer|{_SPANISH_STREET}) "
_NO_PLAIN_WORD = rf"(?!\s|(?!{_OPENER})\p{{L}}{{1,64}}+[.,]?\s(?!\d|[ \t]{{0,3}}[:=]))"
# In a run of lower-case words, a match can start only at the last word.
_LOWER_CASE_RUN = r" \p{Ll}[a-z ,\p{Ll}]*[ ,](?=\p{Ll})"

# Matches structured PII and possible names.
PERSONAL_DATA = f"{_START}(?:{_NO_PLAIN_WORD}(?:{_STRUCTURED}){_END}|{POSSIBLE_NAME})"
# Tests whether a text contains any PII. Skips over plain prose instead of trying every character.
ANY_PERSONAL_DATA = (
    rf"\A(?:{_LOWER_CASE_RUN}|\s|(?!{PERSONAL_DATA})(?:[A-Za-z0-9]++|(?s:.)))*+(?!\z)"
)
# Matches all structured PII, and every word that could be a name.
CANDIDATE = f"{_START}(?:{_NO_PLAIN_WORD}(?:{_STRUCTURED}){_END}|{WORD})"


def is_word(candidate: Column) -> Column:
    """Return whether a ``CANDIDATE`` match is just a capitalised word."""
    return candidate.rlike(rf"^{WORD}\z")


def parse_mention(mention: Column) -> Column:
    """Parse a ``CANDIDATE`` match into a struct with the fields of :class:`PiiPattern`."""

    def build_struct(kind: str, *parts: Column) -> Column:
        fields = zip([F.lit(kind), *parts], PiiPattern._fields)
        return F.struct(*(part.alias(name) for part, name in fields))

    result = F.when(
        is_word(mention), build_struct("name", mention, F.lit(""), F.lit(""))
    )
    for pattern in PII_PATTERNS:
        anchored_regex = rf"^({pattern.before})({pattern.value})({pattern.after})\z"
        parts = [
            F.regexp_extract(mention, anchored_regex, group) for group in (2, 1, 3)
        ]
        result = result.when(
            mention.rlike(anchored_regex), build_struct(pattern.kind, *parts)
        )
    return result.otherwise(build_struct("secret", mention, F.lit(""), F.lit("")))
