"""Scan texts for license notices and SPDX tags, and score how much they restrict reuse.

One Aho-Corasick automaton finds all notice phrases and tags in a single pass over a text's words. Tag values, and
notices that offer a choice, are treated as license expressions with AND, OR and WITH. A shunting-yard parser
converts these to postfix order for evaluation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.documents import with_struct_fields
from tillhouse.llm.words import as_bytes, make_text_udf

# Lowercase notice phrases mapped to their license family: the four most common first, then the rest.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = COMMON_NOTICES | {
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "into the public domain": "public-domain",
    "isc license": "isc",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
SPDX_TAG = "spdx license identifier"

# Restriction score per license family: from unrestricted, through attribution and copyleft, to no reuse allowed.
UNKNOWN = "unknown"
RESTRICTION_SCORES = {
    **dict.fromkeys(("0bsd", "cc0", "public-domain", "unlicense"), 0.0),
    **dict.fromkeys(("apache", "bsd", "cc-by", "isc", "mit", "zlib"), 0.2),
    **dict.fromkeys(("epl", "lgpl", "mpl"), 0.4),
    **dict.fromkeys(("agpl", "cc-by-sa", "gfdl", "gpl"), 0.6),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd", UNKNOWN), 0.8),
    "proprietary": 1.0,
}
# An exception such as "WITH Classpath-exception-2.0" makes a license more permissive without changing its category.
EXCEPTION_FACTOR = 0.9

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
# Two notices offer a choice if at most this many words separate them, including an "or" other than "or later".
CHOICE_WINDOW_WORDS = 6

SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "expression": pa.string(),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_DDL = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "expression string, restriction double"
)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)
_EXPRESSION = re.compile(rb"[\"']?[ \t]*[:=]?[ \t]*[\"']?([A-Za-z0-9.+() \t-]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?")
_CHOICE = re.compile(r"\bor\b(?! (?:any )?later)")


class Notice(NamedTuple):
    """A matched license phrase or SPDX tag, starting at the zero-based index `word`."""

    word: int
    phrase: str
    label: str

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add `n_words`, all matched `notices`, their combined license `expression`, and its `restriction` in [0, 1].

    Words are runs of letters, digits and non-ASCII characters; matching ignores case and separators. Nested
    notices are all listed, but only the longest counts. Separate statements are combined with AND, as are the
    licenses in a malformed expression. A text with no notices, including a null or empty one, gets a null
    expression and restriction 0. That only means nothing was detected; it is not a grant of rights.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text, automaton) for text in as_bytes(texts)], SCAN_RESULT_TYPE
        )

    return with_struct_fields(
        docs,
        make_text_udf(scan_batch, _SCAN_RESULT_DDL)("text"),
        SCAN_RESULT_TYPE.names,
    )


def evaluate_restriction(tokens: Sequence[str]) -> float:
    """Score an expression: OR takes the lower restriction, AND the higher. Raises `ValueError` if it is malformed."""
    stack = []
    for token in to_postfix(tokens):
        if token not in PRECEDENCE:
            stack.append(RESTRICTION_SCORES[get_license_family(token)])
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(
            {
                "OR": min(left, right),
                "AND": max(left, right),
                "WITH": left * EXCEPTION_FACTOR,
            }[token]
        )
    return stack.pop()


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm. Raises `ValueError` if it is malformed."""
    output = []
    operator_stack = ["("]
    expects_operand = True
    for token in (*tokens, ")"):
        must_follow_operand = token in PRECEDENCE or token == ")"
        if must_follow_operand == expects_operand or not operator_stack:
            raise ValueError(f"Misplaced {token} in {' '.join(tokens)}")
        while must_follow_operand and PRECEDENCE.get(
            operator_stack[-1], -1
        ) >= PRECEDENCE.get(token, 0):
            output.append(operator_stack.pop())
        expects_operand = token in PRECEDENCE or token == "("
        if token == ")":
            operator_stack.pop()
        else:
            (operator_stack if expects_operand else output).append(token)
    if operator_stack:
        raise ValueError(f"Unclosed bracket in {' '.join(tokens)}")
    return output


def get_license_family(identifier: str) -> str:
    """Return the license family of an identifier such as GPL-3.0-only, by longest prefix match."""
    normalized = identifier.lower().rstrip("+") + "-"
    return max(
        (label for label in RESTRICTION_SCORES if normalized.startswith(f"{label}-")),
        key=len,
        default=UNKNOWN,
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalized = text.translate(_WORD_BYTES)
    words = normalized.split()
    matches = list(_find_phrases(words, automaton))
    if not matches:
        return len(words), [], None, 0.0

    notices = [notice for notice in matches if notice.phrase != SPDX_TAG]
    statements = []
    word_ends = (
        [word.end() for word in re.finditer(rb"[^ ]+", normalized)]
        if len(notices) < len(matches)
        else []
    )
    cursor, after_notice = 0, False
    for notice in matches:
        if notice.phrase == SPDX_TAG:
            tokens, word_count = _parse_tag_expression(text, word_ends[notice.end - 1])
            notices += [
                Notice(notice.word, SPDX_TAG, get_license_family(license_id))
                for license_id in _extract_license_ids(tokens)
            ]
            statements.append(tokens)
            cursor = notice.end + word_count
            after_notice = False
        elif notice.word >= cursor:
            gap_words = words[cursor : notice.word]
            if (
                after_notice
                and len(gap_words) <= CHOICE_WINDOW_WORDS
                and _CHOICE.search(_join_padded_words(gap_words))
            ):
                statements[-1] += ["OR", notice.label]
            else:
                statements.append([notice.label])
            cursor, after_notice = notice.end, True

    expression = _join_with_and(list(dict.fromkeys(map(tuple, statements))))
    return (
        len(words),
        sorted(notices),
        " ".join(expression).replace("( ", "(").replace(" )", ")"),
        evaluate_restriction(expression),
    )


def _find_phrases(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[Notice]:
    """Yield all phrase matches ordered by start position, longest first on ties."""
    padded_text = _join_padded_words(words)
    matches = sorted(
        (end_index - len(phrase) - 1, -len(phrase), phrase)
        for end_index, phrase in automaton.iter(padded_text)
    )
    word_index = prev_start = 0
    for start, _, phrase in matches:
        word_index = word_index + padded_text.count(" ", prev_start, start)
        prev_start = start
        yield Notice(word_index, phrase, NOTICES.get(phrase, UNKNOWN))


def _parse_tag_expression(text: bytes, start: int) -> tuple[list[str], int]:
    """Parse a tag's value, ignoring trailing prose. Return a well-formed expression and the number of words consumed."""
    tokens = []
    for token in _TOKEN.findall(_EXPRESSION.match(text, start)[1].decode()):
        token = token.upper() if token.upper() in PRECEDENCE else token
        if (
            tokens
            and tokens[-1] not in (*PRECEDENCE, "(")
            and token not in (*PRECEDENCE, ")")
        ):
            break
        tokens.append(token)
    word_count = len(" ".join(tokens).encode().translate(_WORD_BYTES).split())
    try:
        to_postfix(tokens)
    except ValueError:
        tokens = _join_with_and(
            [[license_id] for license_id in _extract_license_ids(tokens) or [UNKNOWN]]
        )
    return tokens, word_count


def _extract_license_ids(tokens: Sequence[str]) -> list[str]:
    """Return the license identifiers in an expression, excluding exception identifiers."""
    return [
        token
        for prev, token in zip(["", *tokens], tokens)
        if token not in (*PRECEDENCE, "(", ")") and prev != "WITH"
    ]


def _join_with_and(statements: Sequence[Sequence[str]]) -> list[str]:
    tokens = []
    for statement in statements:
        tokens += (
            ["AND", "(", *statement, ")"]
            if len(statement) > 1 and len(statements) > 1
            else ["AND", *statement]
        )
    return tokens[1:]


def _join_padded_words(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")
