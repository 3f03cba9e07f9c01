"""Column functions for keyed surrogates that preserve an entity's format, script and gender.

An entity is a value normalized to lowercase letters and digits, so that all formatting variants
map to the same surrogate. As exceptions, IPv4 addresses keep their dots and passwords their symbols.
"""

from __future__ import annotations

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaintally.llm.personal_data import (
    FRENCH_ARTICLE,
    FRENCH_STREET,
    GERMAN_STREET,
    GIVEN_NAMES,
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# Suffixes that indicate the gender of a Slavic, Greek, Icelandic or Romance name.
_GENDERED_ENDING = (
    "(?<=..)(?:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|ski|ska|ová|dóttir|son|[aoаяαη])$"
)
# Attempts that use a real given name before switching to synthetic ones, as real names can run out.
_REAL_NAME_ATTEMPTS = 12
# Final letter that marks the gender of a synthetic given name, by script.
_ENDINGS_BY_SCRIPT_AND_GENDER = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "н",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ς",
}
# Matches the words between the street name and the house number in a normalized entity.
_STREET_WORDS = (
    rf"(?<=\d[a-z]?)(?:{FRENCH_STREET})(?:{FRENCH_ARTICLE.replace(' ', '')})?(?=..)"
    rf"|(?:{GERMAN_STREET})(?=\d)"
)


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# Each character is replaced using the alphabet of the first character class it matches.
_ALPHABETS = [
    (r"\p{N}", string.digits),
    ("[-._]", "-._"),
    (r"\P{L}", "!#$%&()*+<>?@^~"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюяії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "י")),
    (r"\p{IsDevanagari}", _char_range("क", "न")),
    (r"\p{IsThai}", _char_range("ง", "ร")),
    (r"\p{IsHiragana}", _char_range("か", "ち")),
    (r"\p{IsKatakana}", _char_range("カ", "チ")),
    (r"\p{IsHangul}", _char_range("가", "하", 588)),
    (r"\p{IsHan}", _char_range("一", "人")),
]
_CONSONANTS = "bcdfghjklmnprstvwz"


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form shared by all formatting variants of a value."""
    alphanumeric = F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "")
    no_whitespace = F.regexp_replace(F.lower(value), r"\s", "")
    return (
        F.when(kind == "ipv4", value)
        .when(kind == "password", no_whitespace)
        .otherwise(alphanumeric)
    )


def match_formatting(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the casing and separators of the original mention to its surrogate."""

    def apply_kind_pattern(regex_fn: Callable[[str], Column]) -> Column:
        return F.when(kind == "password", regex_fn(r"\S")).otherwise(
            regex_fn(_LETTER_OR_DIGIT)
        )

    columns = [
        apply_kind_pattern(lambda pattern: F.split(value, pattern)).alias("separator"),
        apply_kind_pattern(
            lambda pattern: F.regexp_extract_all(value, F.lit(pattern), 0)
        ).alias("old"),
        F.split(surrogate, "").alias("new"),
    ]

    def format_character(item: Column) -> Column:
        cased = F.when(
            item["old"] != F.lower(item["old"]), F.upper(item["new"])
        ).otherwise(item["new"])
        return F.concat_ws("", item["separator"], cased)

    formatted = F.array_join(F.transform(F.arrays_zip(*columns), format_character), "")
    return F.when(kind == "ipv4", surrogate).otherwise(formatted)


def given_name_mapping(key: str) -> Column:
    """Return a one-to-one map from each known given name to another of its script and gender."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = names.lower().split()
        cycle.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _seeded_index(seed: Column, position: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(n_choices)).cast("int")


def _randomize_characters(template: Column, seed: Column, is_hex: Column) -> Column:
    def get_alphabet(character: Column) -> Column:
        alphabet = F.when(is_hex & character.between("a", "f"), "abcdef")
        for char_class, replacements in _ALPHABETS:
            alphabet = alphabet.when(character.rlike(char_class), replacements)
        return alphabet.otherwise(_CONSONANTS)

    def sample_character(alphabet: Column, position: Column) -> Column:
        return F.substr(
            alphabet, _seeded_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(
        F.transform(F.transform(F.split(template, ""), get_alphabet), sample_character),
        "",
    )


def _with_luhn_digit(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _surrogate_ipv4(address: Column, seed: Column, growth: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        width_index = F.length(octet) - 1
        min_value = F.get(F.lit([1, 10, 100]), width_index)
        n_choices = F.get(F.lit([9, 90, 155]), width_index)
        # Octets only go outside their range once addresses of every width are nearly exhausted.
        any_width = 1 + _seeded_index(seed, position, 154 + 100 * growth)
        return F.when(
            growth == 0, min_value + _seeded_index(seed, position, n_choices)
        ).otherwise(any_width)

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _restore_street_words(address: Column, randomized: Column) -> Column:
    words = F.regexp_extract(address, _STREET_WORDS, 0)
    position = F.regexp_instr(address, F.lit(_STREET_WORDS))
    return F.when(position > 0, F.overlay(randomized, words, position)).otherwise(
        randomized
    )


def _gendered_given_name(
    randomized: Column, seed: Column, prefer_real_name: Column
) -> Column:
    """Return a real or synthetic given name matching the entity's script, gender and length."""
    result, length = randomized, F.length("entity")
    for (script, gender), suffix in _ENDINGS_BY_SCRIPT_AND_GENDER.items():
        names = F.split(F.lit(GIVEN_NAMES[script, gender].lower()), " ")
        names = F.filter(names, lambda name: F.length(name) == length)
        real = F.get(
            names, _seeded_index(seed, F.lit(-1), F.greatest(F.size(names), F.lit(1)))
        )
        synthetic = F.concat(
            F.left(randomized, length + F.col("growth") - 1), F.lit(suffix)
        )
        is_match = (F.col("gender") == gender) & F.col("entity").rlike(
            rf"^\p{{Is{script}}}"
        )
        result = F.when(
            is_match, F.coalesce(F.when(prefer_real_name, real), synthetic)
        ).otherwise(result)
    return result


def propose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a surrogate column, ``stand_in``, to rows of ``kind, entity, gender, attempt, growth``.

    The surrogate is unpredictable without the key and ``growth`` characters longer than the entity.

    Digits map to digits, and vowels and consonants keep their class and script. Names keep a
    gendered suffix, cards their first digit, phone numbers a leading zero, IBANs their country code
    and addresses their street type. Check digits are valid, and IP addresses are in range.
    """
    kind, entity, growth, seed, randomized = map(
        F.col, ["kind", "entity", "growth", "seed", "new"]
    )
    inner_hash = F.sha2(
        F.concat_ws(" ", F.lit(key), F.col("attempt").cast("string"), kind, entity), 256
    )
    per_row_fields = F.struct(
        F.sha2(F.concat(F.lit(key), inner_hash), 256).alias("seed"),
        ((kind != "name") & entity.rlike("^[0-9a-f]++$")).alias("hexadecimal"),
    )
    template = (
        F.when(kind == "name", F.regexp_replace(entity, _GENDERED_ENDING, ""))
        .when(kind.isin("phone", "ssn"), F.substr(entity, F.lit(2)))
        .when(kind == "card", F.substr(entity, F.lit(3)))
        .when(kind == "iban", F.substr(entity, F.lit(5)))
        .otherwise(entity)
    )
    padded_template = F.concat(template, F.repeat(F.right(entity, F.lit(1)), growth))
    first_char = F.left(entity, F.lit(1))
    leading_digit = (
        F.when(first_char == "0", 0)
        .otherwise(2 + _seeded_index(seed, F.lit(-1), 7))
        .cast("string")
    )
    name = F.concat(randomized, F.regexp_extract(entity, _GENDERED_ENDING, 0))
    surrogate = (
        F.when(
            kind == "name",
            _gendered_given_name(name, seed, F.col("attempt") < _REAL_NAME_ATTEMPTS),
        )
        .when(kind.isin("phone", "ssn"), F.concat(leading_digit, randomized))
        .when(kind == "card", _with_luhn_digit(F.concat(first_char, randomized)))
        .when(kind == "iban", _build_iban(F.left(entity, F.lit(2)), randomized))
        .when(kind == "ipv4", _surrogate_ipv4(entity, seed, growth))
        .when(kind == "street", _restore_street_words(entity, randomized))
        .otherwise(randomized)
    )
    # Generator columns are evaluated once per row; regular columns would be inlined per character.
    return (
        entities.select("*", F.inline(F.array(per_row_fields)))
        .withColumn(
            "new", _randomize_characters(padded_template, seed, F.col("hexadecimal"))
        )
        .select(*entities.columns, surrogate.alias("stand_in"))
    )
