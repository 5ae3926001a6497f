"""Language-agnostic extraction of name-literal pairs from source code and configuration files.

A single lexer handles the syntax these languages share. Each token type is encoded as one character, so the grammar
is a few regular expressions over a string of type codes. Comments are parsed as code; other text, such as prose,
matches no rule.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

Span = tuple[int, int]
Token = tuple[str, Span]

# A quote opens a string unless it follows a letter, as in "don't", or is escaped.
_STRING_PREFIX = r"(?<![\w\\])[rbfuRBFU@]{0,2}"
# Line continuations and the `new` keyword before a constructor produce no tokens.
_IGNORED_SYNTAX = r"\\\r?\n|new[ ](?=[\w.]++\()"
_TOKEN = re.compile(
    rf"""
      {_STRING_PREFIX} (?P<fence>"{{3}}|'{{3}}) (?P<block>.*?) (?P=fence)
    | {_STRING_PREFIX} (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<directive>\#define\b|ENV\b|ARG\b)
    | --(?P<flag>\w[\w-]*+)
    | (?P<stop>[=!<>]==?|::|[;&{{}}\#]|//)
    | (?P<append>\+=)
    | (?P<assign>:=|=>|<-|\?=|=)
    | (?<=\w\ )string(?=\ *=) | {_IGNORED_SYNTAX}
    | (?P<word>\$\{{[^\s{{}}]*+\}}|[^\s"'`=:+,;&(){{}}\[\]<>]++)
    | (?P<mark>[\S\n])
    """,
    re.VERBOSE | re.DOTALL,
)
# An unquoted value after an operator may contain characters that are operators elsewhere.
_BARE_VALUE = re.compile(
    rf"""[ \t]*+(?!\#|{_IGNORED_SYNTAX}|{_STRING_PREFIX}["'`])"""
    r"""((?:\$\{[^\s{}]*+\}|(?![+=][ \t]*+["'])[^\s"'`,;&(){}\[\]<>])++)"""
)
_SETTER = re.compile(r"(?:set|with)[A-Z_]")
_GETTER = re.compile(r"(?i)(?:.*\.)?(?:env|getenv|getProperty|environ\.get|env\.fetch)")
# Conversions that propagate a secret to their result: functions from their arguments, methods from their receiver.
_CONVERTERS = frozenset(
    "atob b64decode byte bytes from fromhex join of SecretStr str String".split()
)
_CONVERTING_METHODS = frozenset(
    "decode encode getBytes strip toCharArray toString trim".split()
)
# One-character code for each token type. Punctuation is its own code. Words are coded as M (setter), G (config
# getter), C (converter), K (receiver of a conversion method) or W (any other word).
_TOKEN_TYPE_CODES = {
    "block": "S",
    "string": "S",
    "directive": "D",
    "flag": "F",
    "stop": ";",
    "append": "P",
    "assign": "=",
}
# Words that act as operators. O introduces an alternative value and I introduces a condition.
_OPERATOR_CODES = {
    "or": "O",
    "||": "O",
    "??": "O",
    "else": "O",
    "if": "I",
    "?": "?",
    ".": "+",
}

_CALL = r"[WMG](?:\((?:[^()]|\([^()]*+\))*+\)|\[[^\[\]]*+\])++"
_CONDITION = r"I[^\nIO]*+"
_OPERAND = rf"(?:{_CALL}|[SK]|W(?![(\[]))"
_CHAIN = rf"{_OPERAND}(?:(?:{_CONDITION})?\n?[+O]\n?{_OPERAND}|(?<=S)S)*+"
_TEST = rf"{_OPERAND}(?:;{_OPERAND})?\?"
_GROUP = rf"(?:S?C)?[(\[]{{1,2}}\n?{_CHAIN}(?:[,\n]++{_CHAIN})*+[,\n]*+[)\]]"
_VALUE = rf"(?:\n(?=S(?![:=])))?(?P<value>{_GROUP}|{_TEST}{_CHAIN}:{_CHAIN}|{_CHAIN})"
# The parts of a value expression. Only captured parts become operands: lookup keys, strings and identifiers.
_PART = re.compile(
    rf"{_TEST}|{_CONDITION}|W\[(S)\](?![(\[])|G\((S)[^()]*+\)|{_CALL}|(?P<string>S)|([WK])"
)
_STATEMENT_PATTERNS = [
    re.compile(f"(?={pattern})")
    for pattern in (
        # name = value, table["name"] = value, name[] = value, name: Type = value and name += value
        rf"(?P<name>[SWF])(?:\]|\[W?\])?(?::W(?:\[W\])?)?(?:=|(?P<append>P))(?:{_VALUE}(?!=))?",
        # name: value
        rf"(?P<name>[SW]):{_VALUE}(?!=)",
        # define("name", value)
        rf"\((?P<name>S),{_VALUE}[,)]",
        # setName(value)
        rf"(?P<name>M)\({_VALUE}\)",
        # #define name value and --name value
        rf"(?P<name>(?<=D)W|F)(?!\n){_VALUE}",
    )
]
# Chained assignment (a = b = value) and tuple unpacking as a complete statement (a, b = x, y).
_CHAINED_ASSIGNMENT = re.compile(rf"(?P<names>(?:W=){{2,}}+){_VALUE}?")
_UNPACKING = re.compile(
    rf"(?<![^\n;])(?P<names>W(?:,W)++)=(?P<values>{_OPERAND}(?:,{_OPERAND})++)(?![^\n;])"
)
# Name-value pairs embedded in other tokens: XML elements, URL and connection string parameters, URL passwords,
# bearer tokens, variable defaults, and anchored YAML values (matched by both anchor name and key).
_EMBEDDED_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"<(?P<name>[\w.:-]++)[^<>]*+>\s*+(?P<value>[^\s<>]++)\s*+</(?P=name)>",
        r"""[?&;"'](?P<name>\w[\w.-]*+)=(?P<value>[^\s"'`&;<>]++)""",
        r"://[^\s:/@]*+:(?P<value>[^\s/@]++)@",
        r"(?P<name>Bearer) (?P<value>[\w.+/=~-]++)",
        r"\$\{(?P<name>[\w.]++):(?:[-=]|(?![\d?+]))(?P<value>[^\s{}]++)\}",
        r""": &(?P<name>\w++) ++["']?(?P<value>[^\s"']++)""",
        r"""(?<![\w.-])(?P<name>[\w.-]++): &\w++ ++["']?(?P<value>[^\s"']++)""",
    )
]
# A YAML key followed by a block scalar or a list of plain scalars, and the content of one line of either.
_INDENTED = re.compile(
    r"(?m)^(?P<indent> *+)(?P<name>[\w.-]++): *+(?:[|>][+-]?\r?(?:\n(?P=indent) .*+)++|\r?(?:\n *+- [^\s:]++\r?$)++)"
)
_INDENTED_LINE = re.compile(r"""\n *+(?:- )?+["']?([^\r\n]*[^\s"'])""")
# All non-ASCII characters map to one placeholder to keep a value's alphabet small.
_NON_ASCII = re.compile(r"[^\x00-\x7f]+")
# A variable interpolated into a literal: ${name}, {name}, {{ name }}, $name and %(name)s.
_REFERENCE = re.compile(
    r"\$?\{\{? *+([\w.]++)[^{}\n]*+\}\}?|\$(?P<unbraced>[A-Za-z_]\w*+)|%\((\w++)\)s"
)


@dataclass(frozen=True)
class Constant:
    """Summary statistics of a value, stored instead of its text so that repeated doubling cannot exhaust memory."""

    length: float = 0.0
    n_spaces: float = 0.0
    alphabet: frozenset[str] = frozenset()
    is_quoted: bool = False

    def __add__(self, other: "Constant") -> "Constant":
        sizes = self.length + other.length, self.n_spaces + other.n_spaces
        return Constant(
            *sizes, self.alphabet | other.alphabet, self.is_quoted or other.is_quoted
        )


@dataclass(frozen=True)
class Assignment:
    """An assignment to ``name``: its ``literals``, the earlier assignments it ``uses``, and the combined ``value``."""

    name: str
    literals: tuple[Span, ...]
    uses: tuple[int, ...]
    value: Constant


class _Statement(NamedTuple):
    """A parsed assignment whose references are not yet resolved.

    Operand kinds are ``string`` (quoted literal), ``text`` (unquoted literal), ``key`` (reference) and ``word``
    (either an unquoted literal or a reference).
    """

    end: int
    name: str
    operands: list[tuple[str, Span]]
    appends: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, propagating constants through variables, ``+`` and interpolation.

    A variable resolves to its latest assignment. Calls and undefined names evaluate to an empty value, except that a
    standalone undefined name is treated as a literal, as in configuration files. Conversions, lists and conditional
    expressions combine all their operands. Runtime is linear in the length of the text.
    """
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}

    def strip_reference(match: re.Match) -> str:
        """Remove a reference, but keep a mid-literal ``$name``, as in ``pa$word``, if the name is undefined."""
        return (
            match[0]
            if match["unbraced"]
            and match.start()
            and match["unbraced"] not in symbol_table
            else ""
        )

    for _, name, operands, appends in sorted(
        [*_parse_embedded_statements(text), *_parse_statements(text)],
        key=attrgetter("end"),
    ):
        literals, referenced_names, value = [], [name] if appends else [], Constant()
        for kind, (start, end) in operands:
            raw_text, is_quoted = text[start:end], kind == "string"
            if (
                kind == "key"
                or kind == "word"
                and all(
                    _normalize_variable_name(part) in symbol_table
                    for part in raw_text.split("+")
                )
            ):
                referenced_names += raw_text.split("+")
                continue
            referenced_names += (
                reference[reference.lastindex]
                for reference in _REFERENCE.finditer(raw_text)
            )
            if literal := _REFERENCE.sub(strip_reference, raw_text):
                literals.append((start, end))
                value += Constant(
                    len(literal),
                    literal.count(" "),
                    frozenset(_NON_ASCII.sub("é", literal)),
                    is_quoted,
                )

        uses = tuple(
            symbol_table[variable]
            for variable in map(_normalize_variable_name, referenced_names)
            if variable in symbol_table
        )
        if (
            name.lower() == "value"
            and assignments
            and assignments[-1].name.lower() in ("name", "key")
        ):
            name = "".join(text[start:end] for start, end in assignments[-1].literals)
        symbol_table[_normalize_variable_name(name)] = len(assignments)
        assignments.append(
            Assignment(
                name,
                tuple(literals),
                uses,
                sum((assignments[i].value for i in uses), value),
            )
        )
    return assignments


def _tokenize(text: str) -> Iterator[Token]:
    """Yield the type code and span of each token. String spans exclude the quotes."""
    position = 0
    while token := _TOKEN.search(text, position):
        kind, position = token.lastgroup, token.end()
        if kind is None:
            continue
        if kind == "word":
            yield from _tokenize_word(text, *token.span())
            continue
        code = _TOKEN_TYPE_CODES.get(kind, token[kind])
        yield code, token.span(kind)
        if code in "=:P" and (bare_value := _BARE_VALUE.match(text, position)):
            position = bare_value.end()
            yield from _tokenize_word(text, *bare_value.span(1))


def _tokenize_word(text: str, start: int, end: int) -> list[Token]:
    """Tokenize a word as an operator, a call target or a plain word."""
    receiver, _, callee = (
        text[start:end].rpartition(".") if text.startswith("(", end) else ("", "", "")
    )
    if receiver and callee in _CONVERTING_METHODS:
        return [("K", (start, start + len(receiver))), (";", (end, end))]
    code = "C" if callee in _CONVERTERS else "M" if _SETTER.match(callee) else "W"
    code = "G" if callee and _GETTER.fullmatch(text, start, end) else code
    return [(_OPERATOR_CODES.get(text[start:end], code), (start, end))]


def _expand_tuple_unpacking(tokens: list[Token]) -> list[Token]:
    """Rewrite the tokens for ``a, b = x, y`` as ``a = x; b = y``."""
    result = []
    position = 0
    codes = "".join(code for code, _ in tokens)
    for match in _UNPACKING.finditer(codes):
        names = tokens[match.start() : match.end("names") : 2]
        values = [
            tokens[slice(*value.span())]
            for value in _PART.finditer(codes, *match.span("values"))
        ]
        if len(names) == len(values):
            result += tokens[position : match.start()]
            for name, value in zip(names, values, strict=True):
                result += [
                    name,
                    tokens[match.end("names")],
                    *value,
                    (";", value[-1][1]),
                ]
            position = match.end()
    return result + tokens[position:]


def _parse_statements(text: str) -> Iterator[_Statement]:
    tokens = _expand_tuple_unpacking(list(_tokenize(text)))
    codes = "".join(code for code, _ in tokens)
    spans = [span for _, span in tokens]
    for match in (
        match for pattern in _STATEMENT_PATTERNS for match in pattern.finditer(codes)
    ):
        operands = _parse_operands(
            match["value"] or "", spans[slice(*match.span("value"))]
        )
        end, name = (
            spans[max(match.end("name"), match.end("value")) - 1][1],
            text[slice(*spans[match.start("name")])],
        )
        yield _Statement(end, name, operands, bool(match.groupdict().get("append")))
    for match in _CHAINED_ASSIGNMENT.finditer(codes):
        *outer_targets, inner_target = spans[match.start() : match.end("names") : 2]
        yield from (
            _Statement(
                spans[match.end() - 1][1], text[slice(*name)], [("key", inner_target)]
            )
            for name in outer_targets
        )


def _parse_operands(codes: str, spans: list[Span]) -> list[tuple[str, Span]]:
    """Extract the operands from a value's tokens. An unquoted word can be a literal only if it is the entire value."""
    if codes == "W":
        return [("word", spans[0])]
    parts = (part for part in _PART.finditer(codes) if part.lastindex)
    return [
        (part.lastgroup or "key", spans[part.start(part.lastindex)]) for part in parts
    ]


def _parse_embedded_statements(text: str) -> Iterator[_Statement]:
    for match in (
        match for pattern in _EMBEDDED_PATTERNS for match in pattern.finditer(text)
    ):
        name = match.groupdict().get("name", "password")
        yield _Statement(match.end("value"), name, [("string", match.span("value"))])
    for match in _INDENTED.finditer(text):
        lines = _INDENTED_LINE.finditer(text, *match.span())
        yield _Statement(
            match.end(), match["name"], [("text", line.span(1)) for line in lines]
        )


def _normalize_variable_name(name: str) -> str:
    """Strip sigils and qualifiers, so ``$key``, ``*key``, ``self.key`` and ``Settings.key`` all become ``key``."""
    return name.rpartition(".")[2].lstrip("$@*")
