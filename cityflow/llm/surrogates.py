"""Spark expressions that generate deterministic surrogates for entities from a secret key."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from cityflow.functions.binding import bind
from cityflow.llm.columns import regex_alternation, case_when, is_full_match
from cityflow.llm.entities import (
    GROUPED_KINDS,
    STREET_PARTICLES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    strip_separators,
)
from cityflow.llm.person_names import GENDERED_ENDINGS

# Each character is replaced from the alphabet of the first character class it matches. Vowels
# and consonants have separate alphabets so that generated names stay pronounceable.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}


class SurrogateGenerator:
    """Generates candidate surrogates that preserve an entity's kind, script and format.

    Each candidate is derived from the key, the entity and the attempt number with HMAC-SHA256.
    Given names instead map one-to-one to the next name in a keyed permutation of their group.
    """

    def __init__(self, key: str, name_groups: Iterable[Sequence[str]]) -> None:
        self._key = hashlib.sha512(key.encode()).digest()
        self._successors: dict[str, str] = {}
        for group in name_groups:
            names = {name.lower() for name in group} - set(self._successors)
            names = sorted(
                names, key=lambda name: hmac.digest(self._key, name.encode(), "sha256")
            )
            if len(names) < 2:
                raise ValueError(
                    "Each group needs at least two given names of its own."
                )
            self._successors |= zip(names, names[1:] + names[:1])

    def propose(
        self, kind: Column, entity: Column, attempt: Column, pad_length: int = 0
    ) -> Column:
        """Return a surrogate with ``pad_length`` extra characters, or null if the attempt fails."""

        def generate_candidate(seed: Column) -> Column:
            candidate = case_when(
                (kind == name, generate(entity, seed))
                for name, generate in _GENERATORS.items()
            )
            padding = repeat(regexp_extract(entity, r"[\p{L}\p{N}]", 0), pad_length)
            return concat(candidate, _substitute_chars(padding, reverse(seed)))

        def null_if_given_name(candidate: Column) -> Column:
            return when(~candidate.isin(*self._successors), candidate)

        seed = self._digest(concat_ws(":", kind, attempt, entity))
        successors = create_map(*map(lit, chain(*self._successors.items())))
        surrogate = bind(bind(seed, generate_candidate), null_if_given_name)
        return when(kind == "given_name", successors[entity]).otherwise(surrogate)

    def _digest(self, message: Column) -> Column:
        inner_key, outer_key = (
            lit(bytes(byte ^ pad for byte in self._key)) for pad in (0x36, 0x5C)
        )
        inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
        return sha2(concat(outer_key, inner_hash), 256)


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators and capitalization to the surrogate."""

    def replace_unless_separator(char: Column, index: Column) -> Column:
        position = length(strip_separators(left(mention, index + 1)))
        replacement = substr(surrogate, position, lit(1))
        return when(strip_separators(char) == "", char).otherwise(replacement)

    def match_char_case(char: Column, index: Column) -> Column:
        is_upper = substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}")
        return when(is_upper, upper(char)).otherwise(char)

    def match_case(text: Column) -> Column:
        mixed_case = array_join(transform(split(text, ""), match_char_case), "")
        cased = when(kind == "secret", text).when(
            mention == upper(mention), upper(text)
        )
        return cased.when(mention.rlike(r"\p{Lu}"), mixed_case).otherwise(text)

    suffix = substr(surrogate, length(strip_separators(mention)) + 1)
    formatted = concat(
        array_join(transform(split(mention, ""), replace_unless_separator), ""), suffix
    )
    return bind(
        when(kind.isin(*GROUPED_KINDS), formatted).otherwise(surrogate), match_case
    )


def _substitute_chars(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each letter and digit with a seeded pseudorandom one of the same class and case."""

    def substitute_char(char: Column, index: Column) -> Column:
        def sample_char(alphabet: str) -> Column:
            return lit(list(alphabet))[pmod(xxhash64(seed, index), len(alphabet))]

        lowercase = lower(char)
        cases = (
            (lowercase.rlike(pattern), sample_char(alphabet))
            for pattern, alphabet in alphabets.items()
        )
        replacement = case_when(cases).otherwise(char)
        return bind(
            replacement, lambda c: when(lowercase == char, c).otherwise(upper(c))
        )

    return array_join(transform(split(text, ""), substitute_char), "")


def _substitute_chars_between(
    text: Column, seed: Column, start: str = "", end: str = ""
) -> Column:
    """Like ``_substitute_chars``, but keep the prefix and suffix matching ``start`` and ``end``."""
    prefix, middle, suffix = (
        regexp_extract(text, rf"\A({start})(.{{2,}}?)({end})\z", group)
        for group in (1, 2, 3)
    )
    return concat(prefix, _substitute_chars(middle, seed), suffix)


def _generate_email(entity: Column, seed: Column) -> Column:
    return _substitute_chars_between(entity, seed, end=r"\.[^.]+")


def _generate_surname(entity: Column, seed: Column) -> Column:
    return _substitute_chars_between(
        entity, seed, end=regex_alternation(GENDERED_ENDINGS) + "?"
    )


def _generate_address(entity: Column, seed: Column) -> Column:
    """Replace the house number and street name, preserving the street type."""
    preserved_words = [
        word.lower() for word in (*STREET_SUFFIXES, *STREET_PREFIXES, *STREET_PARTICLES)
    ]

    def substitute_word(word: Column, index: Column) -> Column:
        return when(word.isin(preserved_words), word).otherwise(
            _substitute_chars(word, concat(seed, index))
        )

    address = array_join(transform(split(entity, " "), substitute_word), " ")
    return regexp_replace(address, r"\A0", "1")


def _generate_hex(entity: Column, seed: Column) -> Column:
    return _substitute_chars(entity, seed, _HEX_ALPHABETS)


def _generate_secret(entity: Column, seed: Column) -> Column:
    is_hex = is_full_match(entity, r"[\p{XDigit}-]+")
    return when(is_hex, _generate_hex(entity, seed)).otherwise(
        _substitute_chars(entity, seed)
    )


def _seeded_int(
    seed: Column, salt: Column | int, min_value: int, max_value: int
) -> Column:
    return min_value + pmod(xxhash64(seed, lit(salt)), max_value - min_value + 1)


def _generate_phone(entity: Column, seed: Column) -> Column:
    """Generate nine digits. The last seven are a local number, so they can't start with 0 or 1."""
    local_number = _seeded_int(seed, 1, 2_000_000, 9_999_999)
    return format_string("%02d%d", _seeded_int(seed, 0, 0, 99), local_number)


def _generate_ssn(entity: Column, seed: Column) -> Column:
    parts = (
        _seeded_int(seed, i, 1, max_value)
        for i, max_value in enumerate((665, 99, 9999))
    )
    return format_string("%03d%02d%04d", *parts)


def _generate_ipv4(entity: Column, seed: Column) -> Column:
    def generate_octet(octet: Column, index: Column) -> Column:
        bounds_by_width = enumerate(((1, 9), (10, 99), (100, 223)), start=1)
        return case_when(
            (length(octet) == n, _seeded_int(seed, index, *bounds))
            for n, bounds in bounds_by_width
        )

    return array_join(transform(split(entity, r"\."), generate_octet), ".")


def _generate_card(entity: Column, seed: Column) -> Column:
    """Generate a card number of the same network and length that passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        total = aggregate(values, lit(0), lambda acc, x: acc + x)
        return concat(digits, pmod(-total, 10))

    payload = left(entity, length(entity) - 1)
    return bind(
        _substitute_chars_between(payload, seed, start=r"\d\d"), append_check_digit
    )


def _generate_iban(entity: Column, seed: Column) -> Column:
    """Generate an IBAN of the same country and format with valid mod-97 check digits."""
    country = left(entity, lit(2))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        chars = split(concat(account, country, lit("00")), "")
        check_digits = 98 - aggregate(chars, lit(0), update_remainder)
        return format_string("%s%02d%s", country, check_digits, account)

    return bind(_substitute_chars(substr(entity, lit(5)), seed), build_iban)


_GENERATORS = {
    "email": _generate_email,
    "surname": _generate_surname,
    "address": _generate_address,
    "secret": _generate_secret,
    "phone": _generate_phone,
    "ssn": _generate_ssn,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_hex,
    "mac": _generate_hex,
    "card": _generate_card,
    "iban": _generate_iban,
}
