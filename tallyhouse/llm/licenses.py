"""Licence detection by sentence matching (German, Manabe and Inoue 2010).

Each text is split into sentences. Those containing legal keywords are normalised and mapped to the
id of a known licence sentence, or to ``unknown``. Ordered rules then match sequences of ids, so a
licence is reported only if its clauses appear in order with no unrelated clause between them.
Mentioning a licence by name does not count as a grant. The scan is a projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from tallyhouse.llm.expressions import bind, collection_literal, null_as_empty
from tallyhouse.llm.license_rules import (
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often wrapped and commented out, so a line break ends a sentence only before a blank
# line, a list item or a word that starts a notice. "v. 2.0" is not a sentence boundary.
_LINE_PREFIX = r"[ \t\r#/*;%>]*+"
_SENTENCE_START = r"-[ ]|\d\.[ ]|Copyright|SPDX|Licen[sc]ed|Licen[sc]e:|Released|Permission|This[ ]|All[ ]"
SENTENCE_END = rf"[.!?](?<!\bv\.)\s|:\r?\n|\n(?={_LINE_PREFIX}(?:\n|{_SENTENCE_START}))"


def _normalise_sentence(sentence: Column) -> Column:
    """Standardise spelling and strip punctuation and comment markers from a lowercase sentence."""
    sentence = regexp_replace(sentence, r"©|\(c\)", " copyright ")
    sentence = replace(sentence, lit("licenc"), lit("licens"))
    return trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def sentence_ids(
    text: Column | str,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    stems: Sequence[str] = LEGAL_STEMS,
) -> Column:
    """Return the id of each sentence that contains one of ``stems``, in text order."""

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(rf"\b(?:{pattern})\b"), sentence_id)
            for sentence_id, pattern in sentence_patterns.items()
        )
        return coalesce(*matches, lit(UNKNOWN))

    sentences = transform(
        split(null_as_empty(text), SENTENCE_END), lambda sentence: lower(sentence)
    )
    legal_sentences = F.filter(
        sentences, lambda sentence: reduce(or_, map(sentence.contains, stems))
    )
    return transform(
        legal_sentences,
        lambda sentence: bind(_normalise_sentence(sentence), classify_sentence),
    )


def _rule_to_regex(rule: LicenseRule) -> str:
    """Convert a rule to a regular expression over sentence ids encoded as ``<a><b>``."""
    steps = (step.partition("?") for step in rule.sentences.split())
    return "".join(
        f"(?:<(?:{alternatives})>){quantifier}" for alternatives, quantifier, _ in steps
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's matches with its index, in rule order; return the indices in text order."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    for index, rule in enumerate(rules):
        sequence = regexp_replace(sequence, _rule_to_regex(rule), f"#{index}")
    return regexp_extract_all(sequence, lit(r"#(\d+)")).cast("array<int>")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences declared anywhere in each ``text``. Returns one row per input row:

    - ``doc_id``: passed through unchanged, including nulls and duplicates;
    - ``licenses``: the distinct licences, in order of appearance;
    - ``terms``: the most restrictive of their terms, or null if no licence was found;
    - ``sentences``: the sentence ids found; ``n_unknown``: how many of them need manual review.

    Null or empty text yields no licences. Other input columns are ignored.
    """
    license_names = collection_literal(
        [rule.license for rule in rules], "array<string>"
    )
    strictness = collection_literal(
        [TERMS.index(rule.terms) for rule in rules], "array<int>"
    )
    max_strictness = array_max(transform("rules", lambda index: strictness[index]))
    return (
        docs.select(
            "doc_id", sentence_ids("text", sentence_patterns, stems).alias("sentences")
        )
        .withColumn("rules", _match_rules(col("sentences"), rules))
        .select(
            "doc_id",
            array_distinct(
                transform("rules", lambda index: license_names[index])
            ).alias("licenses"),
            collection_literal(TERMS, "array<string>")[max_strictness].alias("terms"),
            "sentences",
            size(
                F.filter("sentences", lambda sentence_id: sentence_id == UNKNOWN)
            ).alias("n_unknown"),
        )
    )
