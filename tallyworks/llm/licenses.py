"""Licence detection by sentence matching (German et al., 2010).

A text is split into sentences, each is normalised and mapped to the identifiers of known licence
sentences, and the sequence of identifiers is matched against ordered rules. Matching therefore
ignores line wrapping, comment markers, case and spelling variants, but is sensitive to missing or
added clauses.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import valid_utf8_text
from tallyworks.llm.license_rules import (
    CONJUNCTION_PATTERN,
    CATEGORIES,
    KEYWORD_PATTERN,
    LICENSE_NAME_PATTERNS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Maximum distance, in sentences, between consecutive parts of one licence.
MAX_SENTENCE_DISTANCE = 4

_SENTENCE_END_RE = re.compile(r"(?<!\bv)(?<!\bver)[.!?](?=\s)|\n[^\w\n]*\n")
_KEYWORD_RE = re.compile(KEYWORD_PATTERN)
_SENTENCE_REGEXES = {
    name: re.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}
_LISTED_LICENSE_REGEXES = {
    name: re.compile(rf"{CONJUNCTION_PATTERN} (?:{pattern})\b")
    for name, pattern in LICENSE_NAME_PATTERNS.items()
}
_SPELLING_REPLACEMENTS = (
    (re.compile("licenc"), "licens"),
    (re.compile(r"(?:\b|(?<=pl))v(?:er)?\.? ?(?=\d)"), " version "),
    (re.compile(r"(?<=\d)\.0\b"), ""),
    (re.compile(r"(?<=\d)\+"), " or later"),
)
_TOKEN_RE = re.compile(r"\d+(?:\.\d+)?|[^\W\d_]+")
_FINDINGS_TYPE = pa.struct(
    {
        "licenses": pa.list_(pa.string()),
        "category": pa.string(),
        "sentences": pa.list_(pa.string()),
    }
)


class SentenceMatch(NamedTuple):
    """A matched sentence: its index in the text (``place``), identifier and version suffix."""

    place: int
    identifier: str
    suffix: str


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and the matched ``sentences`` for each row.

    Licences are deduplicated and listed in order of appearance. ``category`` is that of the most
    restrictive, even when a grant offers a choice of several. A grant that matches no rule is
    ``Unknown``, and a negated grant is ignored.

    Text with no licence, including null or empty text, gets empty lists and the category ``none``.
    Rows are scanned independently, without a shuffle, so duplicates and null ids pass through.
    Other columns are ignored, and empty input returns an empty result.
    """
    schema = "licenses array<string>, category string, sentences array<string>"
    findings = F.arrow_udf(_scan_batch, schema)(valid_utf8_text())
    return docs.select("doc_id", findings.alias("found")).select("doc_id", "found.*")


def normalize_sentence(sentence: str) -> str:
    """Normalise a lower-case sentence to plain words and numbers with canonical spellings."""
    for pattern, replacement in _SPELLING_REPLACEMENTS:
        sentence = pattern.sub(replacement, sentence)
    return " ".join(_TOKEN_RE.findall(sentence))


def find_known_sentences(text: str) -> Iterator[SentenceMatch]:
    """Yield the known licence sentences in a text, even if no punctuation separates them."""
    for position, raw_sentence in enumerate(_SENTENCE_END_RE.split(text.lower())):
        if not _KEYWORD_RE.search(raw_sentence):
            continue
        sentence, last_end = normalize_sentence(raw_sentence), 0
        matches = [
            (match, name)
            for name, regex in _SENTENCE_REGEXES.items()
            for match in regex.finditer(sentence)
        ]
        for match, name in sorted(matches, key=lambda pair: pair[0].start()):
            if match.start() >= last_end:
                last_end = match.end()
                yield from _expand_listed_licenses(
                    SentenceMatch(position, name, _version_suffix(match)), match
                )


def match_rules(sentences: list[SentenceMatch]) -> Iterator[tuple[str, str]]:
    """Yield the name and category of each licence matched in a sequence of sentences."""
    start = 0
    while start < len(sentences):
        matching_rules = (
            (rule, end)
            for rule in LICENSE_RULES
            if (end := _find_rule_end(rule, sentences, start))
        )
        rule, end = next(matching_rules, (None, start + 1))
        if rule:
            yield rule.name + sentences[start].suffix, rule.category
        start = end


def _expand_listed_licenses(
    sentence: SentenceMatch, match: re.Match
) -> Iterator[SentenceMatch]:
    """Yield the sentence, followed by a grant for each additional licence that it lists.

    A name repeated without "and" or "or" is treated as an abbreviation of the previous one.
    """
    while sentence.identifier in LICENSE_NAME_PATTERNS:
        candidates = (
            (name, regex.match(match.string, match.end()))
            for name, regex in _LISTED_LICENSE_REGEXES.items()
        )
        name, match = next((pair for pair in candidates if pair[1]), (None, None))
        if not match:
            break
        if name == sentence.identifier and not match["joined"]:
            sentence = sentence._replace(
                suffix=sentence.suffix or _version_suffix(match)
            )
        else:
            yield sentence
            sentence = SentenceMatch(sentence.place, name, _version_suffix(match))
    yield sentence


def _version_suffix(match: re.Match) -> str:
    version, or_later = map(match.groupdict().get, ("version", "later"))
    return (f"-{float(version)}" if version else "") + ("-or-later" if or_later else "")


def _find_rule_end(
    rule: LicenseRule, sentences: list[SentenceMatch], start: int
) -> int | None:
    """Return the exclusive end index if the rule matches at ``start``, otherwise ``None``."""
    idx = start
    for expected in rule.sentences.split():
        is_match = idx < len(sentences) and sentences[
            idx
        ].identifier == expected.rstrip("?")
        if is_match and (
            idx == start
            or sentences[idx].place - sentences[idx - 1].place <= MAX_SENTENCE_DISTANCE
        ):
            idx += 1
        elif not expected.endswith("?"):
            return None
    return idx


def _scan_text(text: str) -> tuple[list[str], str, list[str]]:
    sentences = list(find_known_sentences(text))
    licenses = dict(match_rules(sentences))
    category = max(licenses.values(), key=CATEGORIES.index, default="none")
    return list(licenses), category, [sentence.identifier for sentence in sentences]


def _scan_batch(texts: pa.Array) -> pa.Array:
    """Convert and scan only texts with a keyword in Python; the rest share one empty result."""
    has_keyword = pc.match_substring_regex(texts, KEYWORD_PATTERN, ignore_case=True)
    findings = pa.array(
        map(_scan_text, ["", *texts.filter(has_keyword).to_pylist()]), _FINDINGS_TYPE
    )
    mask = has_keyword.to_numpy(zero_copy_only=False)
    return findings.take(np.cumsum(mask) * mask)
