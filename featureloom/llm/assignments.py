"""Parse assignments in source code and configuration in any language, and score their literals as possible secrets.

At each `=`, `:`, `:=` and `=>`, the preceding tokens are parsed as a declaration and the following tokens as a value.
Declarations may have quoted names, subscripts, array sizes, and a type before or after the name. A value is a quoted
or bare literal, an indented block, a variable reference, or a concatenation of those. It may be in parentheses, in a
cast or on the next line. Within a literal, `$name`, `${name}` and `{name}` also reference earlier variables.
`<name>value</name>` is treated as an assignment too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import dropwhile
from math import log2

import regex

# How strongly a name's suffix suggests that its value is secret. Two-word suffixes take precedence over single words.
SENSITIVE_SUFFIX_SCORES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "accesskey": 0.9,
    "signingkey": 0.9,
    "encryptionkey": 0.9,
    "token": 0.9,
    "pwd": 0.9,
    "credential": 0.8,
    "credentials": 0.8,
    "pass": 0.8,
    "auth": 0.7,
    "authorization": 0.7,
    "dsn": 0.7,
    "connectionstring": 0.7,
    "salt": 0.6,
    "key": 0.55,
    "sortkey": 0.0,
    "primarykey": 0.0,
    "foreignkey": 0.0,
    "partitionkey": 0.0,
    "cachekey": 0.0,
    "publickey": 0.0,
}
# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"none|null|true|false|todo|change_?me|example\w*|your[\w -]*|redacted|[<\[{$%].*",
    re.I,
)
# Lowercase names of text types. They may follow a declared name or be used to cast a literal.
TEXT_TYPES = ("str", "string", "byte", "bytes", "char", "varchar", "secretstr")
# The entropy at which a literal's score saturates, and the entropy cap for identifier-like literals.
PLAUSIBLE_BITS, NAME_LIKE_BITS = 32, 24

_OPERATOR = re.compile(r"[:=>]+")
_REVERSE_TOKEN = regex.compile(r"(?r)[\w.-]+|[^ \t]")
_NAME = re.compile(r"[\w.-]+")
_ANNOTATION = re.compile(
    r"[ \t]*+(?P<type>[&*A-Za-z][\w.&*'?|,\[\]<> \t]*+)(?<=[ \t\]>?])=(?![=>])"
)
_VALUE_TOKEN = re.compile(
    rf"""(?:[ \t]|\\\r?\n)*+(?:
        (?P<newline>\r?\n)
        | (?P<open>(?i:(?:new\ |\[\])?(?:{"|".join(TEXT_TYPES)})(?:::from)?)?\()
        | (?P<close>\))
        | (?P<plus>\+(?![\w/+=]*[\d/=]))
        | [rbufL@]{{0,2}}(?:
            \"\"\"(.*?)\"\"\" | '''(.*?)''' | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`]*+)`
        )
        | (?P<bare>\$\{{\w+\}} | [^\s"'`,;()\[\]{{}}<>]++)
    )""",
    re.X | re.S,
)
_BLOCK_SCALAR = re.compile(
    r"[ \t]*+[|>][+-]?[ \t]*+\r?\n([ \t]++)([^\r\n]++(?:(?:\r?\n)++\1[^\r\n]*+)*+)"
)
_NEXT_LINE_VALUE = re.compile(
    r"""\r?\n(?:[ \t]*+["'(]|[ \t]++[^\s:=]++=*+[ \t]*+(?:\r?\n|$))"""
)
_ELEMENT_TEXT = re.compile(r"([^<>\n]++)</")
_END_OF_STATEMENT = re.compile(r"[ \t]*(?:[\r\n;#}]|$)")
_IS_KEY = re.compile(r"[ \t]*[:=]")
_REFERENCE = re.compile(r"[${]([\w.]+)")
_COMPOUND_IDENTIFIER = re.compile(r"[A-Za-z]++(?:[._]++[A-Za-z]++)++")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


@dataclass(eq=False)
class Assignment:
    """A target name, the spans of the literals assigned to it, and the earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    bits: float = 0.0
    inherited_score: float = 0.0


def score_literals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Yield `(kind, start, end, score)` for every assigned literal.

    The kind is `named` if the score comes from the literal's own target, or `propagated` if it comes from a later
    target that the value flows into. The score is that name's sensitivity times the whole value's normalized entropy.
    """
    for assignment in reversed(list(parse_assignments(text))):
        direct_score = sensitivity(assignment.name) * assignment.bits / PLAUSIBLE_BITS
        score = max(direct_score, assignment.inherited_score)
        for source in assignment.sources:
            source.inherited_score = max(source.inherited_score, score)
        for start, end in assignment.literals:
            yield "named" if direct_score == score else "propagated", start, end, score


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in `text` in order. References resolve to the most recent assignment to that name."""
    symbol_table: dict[str, Assignment] = {}
    resume_position = 0
    for operator in _OPERATOR.finditer(text):
        if operator.start() < resume_position:
            continue
        preceding_tokens = (
            token[0] for token in _REVERSE_TOKEN.finditer(text, 0, operator.start())
        )
        if operator[0] in ("=", ":", ":=", "=>") and (
            names := _parse_declared_names(preceding_tokens)
        ):
            position = operator.end()
            if operator[0] == ":" and (annotation := _ANNOTATION.match(text, position)):
                # `a: b = c` is ambiguous: either `a` has type `b`, or `a` is a label before an assignment to `b`.
                names = [*names, *_NAME.findall(annotation["type"])[-1:]]
                position = annotation.end()
            assignment = Assignment(max(names, key=sensitivity))
            resume_position = _parse_value(text, position, assignment, symbol_table)
        elif (
            operator[0] == ">"
            and _NAME.fullmatch(element := next(preceding_tokens, ""))
            and next(preceding_tokens, "") == "<"
        ):
            names, assignment = [element], Assignment(element)
            if content := _ELEMENT_TEXT.match(text, operator.end()):
                _add_literal(assignment, content, symbol_table)
        else:
            continue
        assignment.bits = min(
            assignment.bits + sum(source.bits for source in assignment.sources),
            PLAUSIBLE_BITS,
        )
        symbol_table.update(dict.fromkeys(names, assignment))
        yield assignment


def _parse_declared_names(reversed_tokens: Iterator[str]) -> list[str]:
    """Parse the declared name from reversed tokens. If it could be a trailing type, return both candidates."""
    tokens = dropwhile(
        lambda token: token in "[]()\"'" or token.isdigit(), reversed_tokens
    )
    if not _NAME.fullmatch(last := next(tokens, "")):
        return []
    previous = next(tokens, "")
    if previous == "[" or last.lower() in TEXT_TYPES:
        while previous in ("[", "]", "*", "As"):
            previous = next(tokens, "")
        return [last, previous] if _NAME.fullmatch(previous) else [last]
    return (
        [last, previous]
        if _NAME.fullmatch(previous) and next(tokens, "") == "var"
        else [last]
    )


def _parse_value(
    text: str,
    position: int,
    assignment: Assignment,
    symbol_table: dict[str, Assignment],
) -> int:
    """Parse a value into `assignment`. Return the position to resume scanning from, which may be inside a literal."""
    if block := _BLOCK_SCALAR.match(text, position):
        _add_literal(assignment, block, symbol_table)
        return block.start(block.lastindex)
    resume_position = position
    depth = 0
    previous_kind = "operator"
    while token := _VALUE_TOKEN.match(text, position):
        kind = token.lastgroup or "quoted"
        expects_term = previous_kind in ("operator", "open", "plus")
        position = token.end()
        if kind == "newline":
            if (
                depth
                or previous_kind == "plus"
                or (expects_term and _NEXT_LINE_VALUE.match(text, token.start(kind)))
            ):
                continue
            break
        if kind == "open" and expects_term:
            depth += 1
        elif kind == "close" and depth:
            depth -= 1
        elif (
            kind == "quoted"
            and (expects_term or previous_kind == "quoted")
            and not _IS_KEY.match(text, position)
        ):
            _add_literal(assignment, token, symbol_table)
        elif kind == "bare" and expects_term:
            resume_position = resume_position if depth else position
            if token[kind] in symbol_table:
                assignment.sources.append(symbol_table[token[kind]])
            elif _is_bare_literal(token[kind], text, position):
                _add_literal(assignment, token, symbol_table)
        elif kind != "plus":
            break
        previous_kind = kind
    return resume_position


def _is_bare_literal(value: str, text: str, end: int) -> bool:
    """Return whether an unquoted token is a literal rather than a call, an unresolved variable or prose."""
    if text.startswith(("(", "["), end) or _COMPOUND_IDENTIFIER.fullmatch(value):
        return False
    return not value.rstrip(".!?:").isalpha() or (
        value.isalpha() and bool(_END_OF_STATEMENT.match(text, end))
    )


def _add_literal(
    assignment: Assignment, literal_match: re.Match, symbol_table: dict[str, Assignment]
) -> None:
    value = literal_match[literal_match.lastindex]
    assignment.sources += [
        symbol_table[name] for name in _REFERENCE.findall(value) if name in symbol_table
    ]
    if value and not PLACEHOLDER.fullmatch(value):
        assignment.literals.append(literal_match.span(literal_match.lastindex))
        entropy_bits = sum(
            count * log2(len(value) / count) for count in Counter(value).values()
        )
        assignment.bits += (
            min(entropy_bits, NAME_LIKE_BITS)
            if _COMPOUND_IDENTIFIER.fullmatch(value)
            else entropy_bits
        )


def sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix: `dbPassword` is sensitive, but `password_length` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return SENSITIVE_SUFFIX_SCORES.get(
        "".join(words[-2:]), SENSITIVE_SUFFIX_SCORES.get("".join(words[-1:]), 0.0)
    )
