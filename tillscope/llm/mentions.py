"""Extract candidate PII mentions: entities with a validated format, and other identifiers in context."""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tillscope.llm.batches import apply_batch_udf

# Seed entity regexes, in the order used to break ties between spans. (*SKIP) does not affect the
# matches: it only prevents a long non-matching run from being retried at every character.
SEED_FORMATS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
ENTITY_TYPES = tuple(SEED_FORMATS)

# Other identifiers: alphanumeric runs, optionally joined by punctuation, containing a digit or @.
_IDENTIFIER = regex.compile(r"[\p{L}\p{N}]++(?:[._/:@-][\p{L}\p{N}]++)*+")
_ADDRESS = regex.compile(r"@?\w++(?:[./:@%+'-]++\w++)*+")
_TOKEN_WITH_DIGIT_OR_AT = regex.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGIT_GROUP_SEPARATOR = regex.compile(r"[\p{Zs}\p{Pd}\t()/]++")
# A value below either threshold with no @ is a short identifier: "24" is ambiguous out of context.
_FEWEST_CHARACTERS, _FEWEST_DIGITS = 7, 4
_CONTEXT_CHARACTERS = 64

_MENTION_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "kind": pa.string(),
    "value": pa.string(),
    "patterns": pa.list_(pa.string()),
}


class Mention(NamedTuple):
    """A text span in code point offsets, end exclusive. `kind` is set only for seed entities."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]


def extract_mentions(text: Column, brief: bool = False) -> Column:
    """Apply `find_mentions` to a non-null text column and return an array of mentions."""
    fields = (
        "start: int, end: int, kind: string, value: string, patterns: array<string>"
    )
    return apply_batch_udf(
        lambda: partial(_extract_mentions_batch, brief),
        f"array<struct<{fields}>>",
        text,
    )


def prefilter_texts(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Texts with no digit or @ cannot match and become empty."""
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, "[0-9@]").to_pylist(), strict=True
    )
    return [
        text.as_py() if is_candidate else "" for text, is_candidate in flagged_texts
    ]


def find_seed_entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and type of each seed entity, in `ENTITY_TYPES` order.

    Matches of one format are leftmost and non-overlapping; a match that fails validation is
    dropped and not retried. Matches of different formats may overlap.
    """
    for entity_type, pattern in SEED_FORMATS.items():
        for match in pattern.finditer(text):
            if _is_valid_entity(entity_type, match[0]):
                yield *match.span(), entity_type


def find_mentions(text: str, brief: bool = False) -> Iterator[Mention]:
    """Yield the seed entities, then other identifiers that are not short and overlap no seed.

    If `brief` is true, yield only the short identifiers instead.
    """
    seed_mask = bytearray(len(text))
    for start, end, entity_type in find_seed_entities(text):
        seed_mask[start:end] = b"\1" * (end - start)
        if not brief:
            yield _build_mention(text, start, end, entity_type)
    for start, end in _find_identifier_spans(text, seed_mask):
        if _is_short_identifier(text[start:end]) == brief:
            yield _build_mention(text, start, end, None)


def _find_identifier_spans(text: str, seed_mask: bytearray) -> list[tuple[int, int]]:
    """Return spans outside seed entities: words containing a digit or @, and runs of digit groups."""
    groups, addresses = [], []
    for token in _TOKEN_WITH_DIGIT_OR_AT.finditer(text):
        for match in _IDENTIFIER.finditer(text, *token.span()):
            if _count_digits(match[0]) and seed_mask.find(1, *match.span()) < 0:
                groups.append(match.span())
        for match in _ADDRESS.finditer(text, *token.span()) if "@" in token[0] else ():
            if "@" in match[0] and seed_mask.find(1, *match.span()) < 0:
                addresses.append(match.span())
    return sorted({*groups, *addresses, *_merge_digit_groups(text, groups)})


def _merge_digit_groups(
    text: str, groups: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Merge adjacent digit groups into one span, including a leading plus sign or parenthesis."""
    runs = []
    for start, end in groups:
        if runs and _DIGIT_GROUP_SEPARATOR.fullmatch(text, runs[-1][1], start):
            start = runs.pop()[0]
        runs.append((start, end))
    for start, end in runs:
        prefix_chars = "+(" if ")" in text[start:end] else "+"
        while start and text[start - 1] in prefix_chars:
            start -= 1
        yield start, end


def _is_short_identifier(value: str) -> bool:
    is_short = len(value) < _FEWEST_CHARACTERS or _count_digits(value) < _FEWEST_DIGITS
    return is_short and "@" not in value


def _extract_mentions_batch(brief: bool, texts: pa.Array) -> pa.Array:
    mentions = [list(find_mentions(text, brief)) for text in prefilter_texts(texts)]
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))


def _build_mention(text: str, start: int, end: int, entity_type: str | None) -> Mention:
    """Build a mention with its lexical patterns: two words before, one on each side, two after."""
    before = [
        "^",
        "^",
        *text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower().split(),
    ]
    after = [*text[end : end + _CONTEXT_CHARACTERS].lower().split(), "$", "$"]
    words = [*before[-2:], "_", *after[:2]]
    patterns = {" ".join(words[offset : offset + 3]) for offset in range(3)}
    # Patterns made only of text boundary markers carry no information about the value.
    boundary_patterns = {"^ ^ _", "^ _ $", "_ $ $"}
    return Mention(
        start, end, entity_type, text[start:end], sorted(patterns - boundary_patterns)
    )


def _is_valid_entity(entity_type: str, value: str) -> bool:
    if entity_type == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if entity_type == "card":
        return 14 <= _count_digits(value) <= 19 and _passes_luhn(value)
    if entity_type == "phone":
        return 10 <= _count_digits(value) <= 15
    return True


def _count_digits(value: str) -> int:
    return sum(map(value.count, string.digits))


def _passes_luhn(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
