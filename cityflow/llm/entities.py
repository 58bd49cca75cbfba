"""Spark expressions for detecting PII and secrets in text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from cityflow.functions.binding import bind
from cityflow.llm.columns import (
    all_matches,
    regex_alternation,
    case_when,
    is_full_match,
)
from cityflow.llm.person_names import TITLES

# Entity kinds in which spaces, dashes and brackets are only formatting.
GROUPED_KINDS = ("card", "iban", "ssn", "phone")

# Street types follow the street name in English and precede it in French, where particles may
# appear between the type and the name.
STREET_SUFFIXES = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Blvd Terrace Crescent".split()
)
STREET_PREFIXES = "rue avenue boulevard allée impasse chemin quai".split()
STREET_PARTICLES = "de du des la".split()


@dataclass(frozen=True)
class _EntityPattern:
    """The regex for an entity kind. ``kept`` matches a non-sensitive prefix to preserve."""

    kind: str
    pattern: str
    kept: str = ""


def _prefixed_secret_pattern(prefix: str, value: str) -> _EntityPattern:
    return _EntityPattern("secret", prefix + value, prefix)


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_UNQUOTED_CHAR = r"""[^\s"',;&]"""
_SECRET_VALUE = _UNQUOTED_CHAR + r"{5,}[\p{L}\p{N}]"
_NO_FRACTION_OR_YEAR = r"(?<!\d\.)(?!(?:(?:19|20)\d\d[ -]){3})"
_IBAN_START = r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|GR|IE|IT|NL|PL|PT|SE)\d\d"
_CAPITALIZED = r"\p{Lu}[\p{LC}\p{M}]{1,39}"
_HOUSE_NUMBER = r"(?=\d)(?!(?<=[Ii]n )(?:19|20)\d\d\b)\d{1,5}\p{Alpha}?"
_STREET_NAME = rf"{_CAPITALIZED}(?:[ -]{_CAPITALIZED}){{0,2}}"

_ENTITY_PATTERNS = (
    _EntityPattern(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    _prefixed_secret_pattern(
        r"""(?i:passw(?:or)?d)["']?(?: ?= ?["']?|: ?["'])""", _SECRET_VALUE
    ),
    _prefixed_secret_pattern(
        r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
        rf"(?={_UNQUOTED_CHAR}{{0,200}}\d)",
        _SECRET_VALUE,
    ),
    _prefixed_secret_pattern("(?:AKIA|ASIA)", r"[A-Z\d]{16}"),
    _prefixed_secret_pattern(
        "(?:gh[pousr]_|sk_live_|xox[abprs]-|AIza)", r"[\w-]{19,}\p{Alnum}"
    ),
    _EntityPattern(
        "iban",
        _IBAN_START + r"(?: ?[A-Z\d]{4}){3}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){0,4}",
    ),
    # No checksum or card network validation: a mistyped number is as sensitive as a valid one.
    _EntityPattern(
        "card",
        _NO_FRACTION_OR_YEAR + r"(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})",
    ),
    _EntityPattern("ssn", r"\d{3}-\d\d-\d{4}"),
    _EntityPattern("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    # The last nine digits are the same in national and international formats.
    _EntityPattern(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){9,14}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4} \d{3,4} ?\d{4}",
        kept=r".*?(?=(?:\d\D*){9}\z)",
    ),
    _EntityPattern("mac", rf"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}(?!:{_HEX})"),
    _EntityPattern(
        "ipv6",
        rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}",
    ),
    _EntityPattern(
        "address",
        rf"{_HOUSE_NUMBER}(?: {_STREET_NAME} {regex_alternation(STREET_SUFFIXES)}"
        rf"|,? (?i:{regex_alternation(STREET_PREFIXES)})(?: {regex_alternation(STREET_PARTICLES)}){{0,2}} {_STREET_NAME})",
    ),
)

_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"
# No entity pattern matches a plain word, so this lookahead skips most text without trying them.
_NO_PLAIN_WORD = r"(?!\p{LC}{0,19}+[,.]?\s[^=:])"
_STRUCTURED_ENTITY = _NO_PLAIN_WORD + regex_alternation(
    entity.pattern for entity in _ENTITY_PATTERNS
)
_SURNAME = rf"(?:[DO]['’])?{_CAPITALIZED}(?:-{_CAPITALIZED})?"


class EntityFinder:
    """Detects structured entities and person names.

    A name is either a known given name followed by a capitalized word, or the capitalized words
    after a title. Once a name is detected, every capitalized occurrence of any of its words in the
    same text also counts as a mention.
    """

    def __init__(self, given_names: Sequence[str]) -> None:
        self._given_names = [name.lower() for name in given_names]
        given = regex_alternation(map(re.escape, given_names))
        titled = rf"{regex_alternation(TITLES)}\.? {_SURNAME}(?: {_SURNAME})?"
        untitled = (
            rf"(?<given>{given})(?: {given}| \p{{Lu}}\.)? (?!\k<given>{_END}){_SURNAME}"
        )
        self._name = rf"(?={_CAPITALIZED}+\.? \p{{Lu}})(?:{titled}|{untitled})"

    def has_entity(self, text: Column) -> Column:
        """Return whether the text contains any entity; false for null."""
        has_match = text.rlike(
            _START + regex_alternation([_STRUCTURED_ENTITY, self._name]) + _END
        )
        return coalesce(has_match, lit(False))

    def cut(self, text: Column) -> Column:
        """Split the text into segments of preserved text (``kept``) followed by a ``mention``.

        ``kind`` is the mention's entity kind. Both are null if the segment ends without an entity.
        """
        candidate = (
            _START + regex_alternation([_STRUCTURED_ENTITY, _CAPITALIZED]) + _END
        )
        full_names = array_join(all_matches(text, _START + self._name + _END), " ")
        name_tokens = array_except(all_matches(full_names, _CAPITALIZED), lit(TITLES))

        def split_segments(names: Column) -> Column:
            def to_segment(gap: Column, match: Column) -> Column:
                return bind(
                    self._classify(match, names),
                    lambda entity: _build_segment(gap, match, entity),
                )

            return zip_with(
                split(text, candidate), all_matches(text, candidate), to_segment
            )

        return bind(transform(name_tokens, lambda token: lower(token)), split_segments)

    def _classify(self, match: Column, names: Column) -> Column:
        """Return a candidate's ``kind`` and ``kept`` prefix, or null if it is not an entity."""

        def build_entity(kind: Column, prefix_pattern: str = "") -> Column:
            prefix = (
                regexp_extract(match, rf"\A(?:{prefix_pattern})", 0)
                if prefix_pattern
                else lit("")
            )
            return struct(kind.alias("kind"), prefix.alias("kept"))

        word = lower(match)
        name_kind = when(word.isin(self._given_names), "given_name").otherwise(
            "surname"
        )
        structured_entity = case_when(
            (
                is_full_match(match, entity.pattern),
                build_entity(lit(entity.kind), entity.kept),
            )
            for entity in _ENTITY_PATTERNS
        )
        is_short_word = is_full_match(match, r"\p{LC}{0,19}")
        return when(array_contains(names, word), build_entity(name_kind)).when(
            ~is_short_word, structured_entity
        )


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize case and separators so mentions of one entity match. Secrets are left unchanged."""
    stripped = when(kind.isin(*GROUPED_KINDS), strip_separators(mention)).otherwise(
        mention
    )
    return when(kind == "secret", mention).otherwise(lower(stripped))


def strip_separators(text: Column) -> Column:
    return regexp_replace(text, r"\P{Alnum}", "")


def _build_segment(gap: Column, match: Column, entity: Column) -> Column:
    return struct(
        concat(gap, coalesce(entity["kept"], match, lit(""))).alias("kept"),
        entity["kind"].alias("kind"),
        substr(match, length(entity["kept"]) + 1).alias("mention"),
    )
