"""AST and parser for the subset of Jinja syntax used by chat templates.

Supported tags are ``{{ expression }}``, ``{# comment #}`` and the statements ``if`` / ``elif`` / ``else``,
``for name in messages``, ``set`` and ``generation``. A hyphen just inside a tag delimiter strips adjacent
whitespace. Expressions support strings, integers, lists, names, ``a.b``, ``a[b]``, ``a | filter``,
``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``, but not function calls.
"""

import re
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    yes: "Expression"
    no: "Expression"


@dataclass(frozen=True)
class BoolOp:
    """A short-circuiting operation: ``left or right`` if ``stops_at`` is true, otherwise ``left and right``."""

    stops_at: bool
    left: "Expression"
    right: "Expression"


Expression = Constant | Name | Call | Conditional | BoolOp


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    yes: "Block"
    no: "Block"


@dataclass(frozen=True)
class Loop:
    name: str
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Output | Assign | Branch | Loop | Generation
Block = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*" """.strip()
_TAG_PATTERN = re.compile(
    rf"\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)[}}%]\}}|\{{#.*?#\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|not\s+in\b|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}

# Binary operator precedence (higher binds tighter). Unary ``not`` falls between ``and`` and the comparisons.
_PRECEDENCE = {"or": 1, "and": 2, "+": 5, "-": 5, "~": 6, "%": 7} | dict.fromkeys(
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"), 4
)
_NOT_PRECEDENCE = 3


def parse(source: str) -> Block:
    """Parse template source into an AST."""
    return _Parser(_tokenize(source)).block(until=("end of template",))


def _tokenize(source: str) -> list[str | Constant]:
    """Tokenize text and literals as constants and the rest as strings. Each tag ends with an ``end of tag`` token."""
    tokens: list[str | Constant] = []
    position, strip_next = 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError("A tag isn't closed.")
        text = text.lstrip() if strip_next else text
        tokens += [
            "output of",
            Constant(text.rstrip() if tag and tag[2] else text),
            "end of tag",
        ]
        if tag and tag[1]:
            tokens += ["output of"] * (tag[1] == "{") + [
                *map(_parse_token, _TOKEN_PATTERN.findall(tag[3])),
                "end of tag",
            ]
        if tag:
            position, strip_next = tag.end(), bool(tag[4])
    return [*tokens, "end of template"]


def _parse_token(spelled: str) -> str | Constant:
    if spelled[0] in "'\"":
        return Constant(
            re.sub(
                r"\\(.)",
                lambda escape: _ESCAPES.get(escape[1], escape[1]),
                spelled[1:-1],
            )
        )
    if spelled.isdecimal():
        return Constant(int(spelled))
    if spelled.lower() in _KEYWORD_VALUES:
        return Constant(_KEYWORD_VALUES[spelled.lower()])
    return " ".join(spelled.split())


class _Parser:
    def __init__(self, tokens: list[str | Constant]) -> None:
        self._ahead = tokens[::-1]

    def block(self, until: tuple[str, ...]) -> Block:
        statements = []
        while self._ahead[-1] not in until:
            statements.append(self._statement())
            self._expect("end of tag")
        return tuple(statements)

    def _statement(self) -> Statement:
        match self._ahead.pop():
            case "output of":
                return Output(self._expression())
            case "if":
                return self._branch()
            case "set":
                name = self._name()
                self._expect("=")
                return Assign(name, self._expression())
            case "for":
                name = self._name()
                self._expect("in", "messages")
                return Loop(name, self._body("endfor"))
            case "generation":
                return Generation(self._body("endgeneration"))
            case other:
                raise TemplateError(f"Expected a statement, found {other}.")

    def _body(self, end_token: str) -> Block:
        self._expect("end of tag")
        body = self.block(until=(end_token,))
        self._expect(end_token)
        return body

    def _branch(self) -> Branch:
        test = self._expression()
        self._expect("end of tag")
        body = self.block(until=("elif", "else", "endif"))
        match self._ahead.pop():
            case "elif":
                return Branch(test, body, (self._branch(),))
            case "else":
                return Branch(test, body, self._body("endif"))
        return Branch(test, body, ())

    def _expression(self) -> Expression:
        value = self._operation(0)
        if not self._accept("if"):
            return value
        return Conditional(
            self._operation(0),
            value,
            self._expression() if self._accept("else") else Constant(None),
        )

    def _operation(self, parent_precedence: int) -> Expression:
        left = (
            Call("not", (self._operation(_NOT_PRECEDENCE),))
            if self._accept("not")
            else self._operand()
        )
        while _PRECEDENCE.get(self._ahead[-1], 0) > parent_precedence:
            operator = self._ahead.pop()
            right = self._operation(_PRECEDENCE[operator])
            is_short_circuit = operator in ("and", "or")
            left = (
                BoolOp(operator == "or", left, right)
                if is_short_circuit
                else Call(operator, (left, right))
            )
        return left

    def _operand(self) -> Expression:
        value = self._atom()
        while True:
            if self._accept("."):
                value = Call("[]", (value, Constant(self._name())))
            elif self._accept("["):
                value = Call("[]", (value, self._expression()))
                self._expect("]")
            elif self._accept("|"):
                value = Call(
                    f"|{self._name()}",
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
            else:
                return value

    def _atom(self) -> Expression:
        if isinstance(self._ahead[-1], Constant):
            return self._ahead.pop()
        if self._accept("["):
            return Call("list", self._items("]"))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        return Name(self._name())

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        token = self._ahead.pop()
        if not (isinstance(token, str) and token.isidentifier()):
            raise TemplateError(f"Expected a name, found {token}.")
        return token

    def _accept(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._ahead.pop())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"Expected {token}, found {self._ahead[-1]}.")
