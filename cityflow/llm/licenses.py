"""Sentence-based licence detection.

Each sentence is normalized and mapped to the ids of the known licence sentences it contains. This
encodes the text as a short sequence such as ``??<bsd_permission><bsd_source><bsd_binary>?``, which
is matched against ordered rules. A rule doesn't match sentences that are out of order or far apart.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from cityflow.functions.binding import bind
from cityflow.llm.columns import (
    all_matches,
    regex_alternation,
    case_when,
    is_full_match,
    pack_row,
    unpack_row,
)
from cityflow.llm.license_rules import (
    LICENSE_KEYWORDS,
    GRANT_PATTERN,
    LICENSE_KINDS,
    NAMED_LICENSES,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Notices are hard-wrapped, so a single line break doesn't end a sentence. Nor does "v." or "1.".
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\n[ *#/]{0,6}\d\.)\s++|\n[ \t\r]*+\n"
_NORMALIZATION = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]++|(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))v(?=\d)|\b(?:the|an?|version|v)\b|\.0\b", " "),
    (" {2,}", " "),
)
# Placeholders for unmatched sentences: "!" if the sentence mentions a licence, otherwise "?".
_OTHER, _UNRECOGNIZED = "?", "!"
# Allow up to two unmatched sentences between consecutive sentences of a rule.
_GAP = "[?!]{0,2}"


def scan_licenses(
    docs: DataFrame, text_column: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    ``licenses`` lists the matched licences in order of first appearance, and ``license_kind`` is
    the most restrictive of their kinds, or null. ``license_sentences`` lists the matched sentence
    ids. ``unrecognized`` counts unmatched sentences that mention a licence, for review. "All
    rights reserved" counts as proprietary unless a licence immediately follows it.

    Null and empty texts have no sentences. No shuffle is needed. All rows are preserved, including
    duplicates, as are all input columns except those overwritten by the four output columns.
    """
    patterns = [
        _GAP.join(re.escape(f"<{name}>") for name in rule.sentences) for rule in rules
    ]

    def find_rule_index(match: Column) -> Column:
        return case_when(
            (match.rlike(rf"{pattern}\z"), i) for i, pattern in enumerate(patterns)
        )

    def lookup_by_rule(values: list) -> Column:
        return transform("rules", lambda index: lit(values)[index])

    packed = pack_row(docs, sequence=bind(lower(text_column), _encode_sentences))
    matches = all_matches(
        col("sequence"), f"(?:<rights_reserved>)?{regex_alternation(patterns)}"
    )
    packed = packed.withColumn(
        "rules", transform(array_distinct(matches), find_rule_index)
    )
    strictest_index = array_max(
        lookup_by_rule([LICENSE_KINDS.index(rule.kind) for rule in rules])
    )
    return unpack_row(
        packed,
        licenses=array_distinct(lookup_by_rule([rule.license for rule in rules])),
        license_kind=get(lit(list(LICENSE_KINDS)), strictest_index),
        license_sentences=regexp_extract_all("sequence", lit("<([^>]+)>")),
        unrecognized=regexp_count("sequence", lit(_UNRECOGNIZED)),
    )


def _encode_sentences(text: Column) -> Column:
    """Encode lowercased text as a string of sentence ids and placeholders."""

    def encode_sentence(sentence: Column) -> Column:
        sentence_ids = when(
            _has_license_keyword(sentence), _match_sentence_ids(sentence)
        )
        placeholder = when(sentence.contains("licen"), _UNRECOGNIZED).otherwise(_OTHER)
        return bind(
            sentence_ids, lambda ids: when(ids != "", ids).otherwise(placeholder)
        )

    sequence = array_join(transform(split(text, _SENTENCE_END), encode_sentence), "")
    return when(_has_license_keyword(text), sequence).otherwise("")


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, LICENSE_KEYWORDS))


def _match_sentence_ids(sentence: Column) -> Column:
    normalized = reduce(
        lambda text, step: regexp_replace(text, *step), _NORMALIZATION, sentence
    )
    named_grant_pattern = GRANT_PATTERN + regex_alternation(
        pattern for _, _, pattern in NAMED_LICENSES
    )
    combined_pattern = regex_alternation(
        [*SENTENCE_PATTERNS.values(), named_grant_pattern]
    )
    phrases = all_matches(trim(normalized), rf"\b{combined_pattern}\b(?!\.\d)")
    patterns = SENTENCE_PATTERNS | {
        name: GRANT_PATTERN + pattern for name, _, pattern in NAMED_LICENSES
    }

    def to_sentence_id(phrase: Column) -> Column:
        return case_when(
            (is_full_match(phrase, pattern), f"<{name}>")
            for name, pattern in patterns.items()
        )

    return array_join(transform(phrases, to_sentence_id), "")
