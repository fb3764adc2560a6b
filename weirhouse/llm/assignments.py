"""A lexer for assignments in source and configuration files, with constant propagation between them.

It recognises ``name = value`` and similar syntax in programs, shell scripts, JSON, YAML, TOML, INI, XML and query
strings, as well as definitions, setter calls, and records with a ``name`` followed by a ``value``. A value is a quoted
or bare literal, a reference to an earlier name, or a concatenation of these. It may also be a fenced or indented
multiline block, whose contents are scanned too, since it often embeds a whole file.
"""

import re
from dataclasses import dataclass, field

# How strongly a name indicates a secret. The first pattern that matches its snake-case form sets the weight.
_SENSITIVITY_WEIGHTS = (
    (
        r"public|_(?:dir|env|file|id|label|len|length|name|path|prompt|size|type|ur[il])_$",
        0.0,
    ),
    (
        r"pass(?:word|wd|phrase)|secret_|token_|credential|(?:api|access|private|signing|encryption|master)_?key",
        1.0,
    ),
    (r"_(?:auth|authorization|bearer|dsn|pass|pw|pwd)_", 0.8),
    (r"_(?:cookie|key|salt|session|signature)_", 0.55),
)
_SENSITIVE_NAMES = [
    (re.compile(pattern), weight) for pattern, weight in _SENSITIVITY_WEIGHTS
]
_WORD_BREAK = re.compile(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])")

# A text that contains none of these markers has no assignments.
ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "#define", "ENV")
_TARGET = re.compile(
    r"""(?<![\w.-]) (?P<name>[\w.-]++) ["']?\]? [ \t]*+
            (?: :[ \t]*+[\w&.\[\]]++[ \t]++=(?=[ \t]) | [:?]= | (?P<append>[+.]=) | => | <- | =(?![=~]) | :(?![:/]) )
            [ \t]*+ (?: (?:Bearer|Basic)[ ] )?
        | (?:\#define|\bENV) [ \t]++ (?P<defined>\w++) [ \t]++ (?![:?+]?=)
        | \b(?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*+) \( \s*+ (?! ["'][\w.-]++["'], | \w++[ \t]*+[=:] )
        | (?i:define|env|environ\.get|header|property|setdefault) \( ["'] (?P<argument>[\w.-]++) ["'], \s*+
            (?:default=)?
        | <(?P<tag>[\w.-]++)>(?=[^<\s]++</)""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""[bfru]{0,2} (?P<quote>"{3}|'{3}|["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
        | (?P<bare> \$\{[\w.]++\} | [^\s"'`,;&<>(){}\[\]]++(?![(\[]) )""",
    re.VERBOSE,
)
_MULTILINE_STRING = re.compile(
    r"""[bfru]{0,2} (?P<fence>"{3}|'{3}|`) \s*+ (?P<fenced>(?s:\s*+(?:\\.|(?!(?P=fence))[^\\]))++) \s*+ (?P=fence)
        | [|>][+-]? \r?\n (?P<indent>[ ]++) (?P<indented> [^\r\n]++ (?:[\r\n]++(?P=indent)[^\r\n]++)*+ )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.[ \t]++|[ \t]*+(?=["'])|(?=\$\{)"""
)
_REFERENCE = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")
_MAX_LENGTH = 2**31 - 1


@dataclass
class Assignment:
    """A parsed assignment. ``target`` is the most sensitive name it flows into; ``length`` is that value's length."""

    target: str
    sensitivity: float
    length: int = 0
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def sensitivity(name: str) -> float:
    """Return a score from 0 to 1 for how strongly a name indicates a secret."""
    snake_case_name = f"_{_WORD_BREAK.sub('_', name).strip('_').lower()}_"
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAMES
            if pattern.search(snake_case_name)
        ),
        0.0,
    )


def find_sensitive_literals(text: str) -> list[tuple[int, int, str, str, float, int]]:
    """Return ``(start, end, value, target, sensitivity, length)`` for each literal that flows into a sensitive name."""
    assignments = _parse_assignments(text)
    # Values only flow to later assignments, so one backward pass propagates each target to all its sources.
    for assignment in reversed(assignments):
        for source in assignment.sources:
            if (assignment.sensitivity, assignment.length) > (
                source.sensitivity,
                source.length,
            ):
                source.target, source.sensitivity = (
                    assignment.target,
                    assignment.sensitivity,
                )
                source.length = assignment.length
    return [
        (
            start,
            end,
            text[start:end],
            assignment.target,
            assignment.sensitivity,
            assignment.length,
        )
        for assignment in assignments
        for start, end in assignment.literals
        if assignment.sensitivity
    ]


def _parse_assignments(text: str) -> list[Assignment]:
    assignments: list[Assignment] = []
    symbol_table: dict[str, Assignment] = {}
    pos = block_end = 0
    while target := _TARGET.search(text, pos):
        name = next(
            filter(None, target.group("name", "defined", "setter", "argument", "tag"))
        )
        pos = target.end()
        if name.lower() == "value" and assignments and _is_record_key(assignments[-1]):
            name = text[slice(*assignments.pop().literals[0])]
        assignment = Assignment(name, sensitivity(name))
        if target["append"] and name in symbol_table:
            assignment.sources.append(symbol_table[name])
        # Nested blocks are not matched, which keeps parsing linear in the text length.
        if (
            pos >= block_end
            and (block := _MULTILINE_STRING.match(text, pos))
            and "\n" in block[0]
        ):
            assignment.literals.append(
                block.span("fenced" if block["fence"] else "indented")
            )
            block_end = block.end()
        else:
            pos = _parse_terms(text, pos, assignment, symbol_table)
        lengths = [end - start for start, end in assignment.literals] + [
            source.length for source in assignment.sources
        ]
        assignment.length = min(sum(lengths), _MAX_LENGTH)
        symbol_table[name] = assignment
        assignments.append(assignment)
    return assignments


def _parse_terms(
    text: str, pos: int, assignment: Assignment, symbol_table: dict[str, Assignment]
) -> int:
    """Add the literals and references starting at ``pos`` to ``assignment``, and return their end offset."""
    term = _TERM.match(text, pos)
    while term:
        group_name = "bare" if term["bare"] else "quoted"
        names = [term["bare"], *map("".join, _REFERENCE.findall(term[group_name]))]
        if sources := [symbol_table[name] for name in names if name in symbol_table]:
            assignment.sources += sources
        elif term[group_name] and not _REFERENCE.fullmatch(term[group_name]):
            assignment.literals.append(term.span(group_name))
        pos = term.end()
        term = (concat_match := _CONCAT_OPERATOR.match(text, pos)) and _TERM.match(
            text, concat_match.end()
        )
    return pos


def _is_record_key(assignment: Assignment) -> bool:
    return (
        assignment.target.lower() in ("key", "name") and len(assignment.literals) == 1
    )
