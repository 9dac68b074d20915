"""Compile a template AST by folding constants and building a Python closure for each node.

Templates are sandboxed by construction: source text is never evaluated as Python, values are limited
to strings, integers, lists and plain mappings, and only the functions listed here can be called.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from tallyhouse.llm.chat.syntax import (
    Call,
    Assign,
    Block,
    Branch,
    Conditional,
    Constant,
    BoolOp,
    Expression,
    Generation,
    Loop,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

Scope = dict[str, object]
Functions = Mapping[str, Callable[..., object]]

# Maximum value length in characters. Prevents a template from exhausting memory by repeatedly doubling a string.
MAX_VALUE_LENGTH = 2**28


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _add(left: object, right: object) -> object:
    if (
        isinstance(left, str)
        and len(left) + len(right) > MAX_VALUE_LENGTH
        or not isinstance(left, str | int)
    ):
        raise TemplateError(
            f"Only numbers and strings of up to {MAX_VALUE_LENGTH} characters can be added."
        )
    return left + right


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    return (
        container[key]
        if isinstance(container, str | tuple) and key in range(len(container))
        else None
    )


FUNCTIONS: Functions = {
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _add(as_text(left), as_text(right)),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: items,
    "|trim": lambda value: as_text(value).strip(),
    "|lower": lambda value: as_text(value).lower(),
    "|upper": lambda value: as_text(value).upper(),
    "|capitalize": lambda value: as_text(value).capitalize(),
    "|length": len,
    "|default": lambda value, fallback: fallback if value is None else value,
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the ``(start, end)`` code point spans of ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Action = Callable[[Scope, RenderBuffer], None]


@dataclass(frozen=True)
class Template:
    """A compiled template, split into the actions run before, inside and after the message loop."""

    opening: Action
    variable: str
    each: Action
    closing: Action

    def render(
        self, messages: Sequence[dict], start_index: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render ``messages``, a slice beginning at ``start_index`` in a conversation of ``total`` messages.

        Slices can be rendered independently; concatenating their output gives the full conversation.
        """
        total = len(messages) if total is None else total
        scope, buffer = {}, RenderBuffer()
        self.opening(scope, RenderBuffer() if start_index else buffer)
        for index, message in enumerate(messages, start_index):
            loop = dict(
                index0=index,
                index=index + 1,
                first=index == 0,
                last=index == total - 1,
                length=total,
            )
            self.each({**scope, self.variable: message, "loop": loop}, buffer)
        if start_index + len(messages) == total:
            self.closing(scope, buffer)
        return buffer


def compile_template(
    source: str, constants: Mapping[str, object], filters: Functions
) -> Template:
    """Compile a template with one top-level ``messages`` loop. Unknown names and filters fail at compile time."""
    functions = {
        **FUNCTIONS,
        **{f"|{name}": function for name, function in filters.items()},
    }
    tree = fold_constants(
        parse(source),
        {name: Constant(value) for name, value in constants.items()},
        functions,
    )
    loop_indices = [
        i for i, statement in enumerate(tree) if isinstance(statement, Loop)
    ]
    if not loop_indices:
        raise TemplateError(
            "A template needs a loop over the messages at its top level."
        )
    i = loop_indices[0]
    prefix, body, suffix = (
        _compile_action(block, functions)
        for block in (tree[:i], tree[i].body, tree[i + 1 :])
    )
    return Template(prefix, tree[i].name, body, suffix)


def fold_constants(
    block: Block, env: dict[str, Expression], functions: Functions
) -> Block:
    """Fold and propagate constants, eliminate dead branches and merge adjacent literal output.

    ``env`` maps each name in scope to its constant, or to itself if not constant. Assignments update it in place.
    """
    folded: list[Statement] = []
    for original in block:
        for statement in _fold_statement(original, env, functions):
            match folded[-1:], statement:
                case _, Output(Constant(None | "")):
                    pass
                case [Output(Constant(previous))], Output(Constant(value)):
                    folded[-1] = Output(
                        Constant(_add(as_text(previous), as_text(value)))
                    )
                case _:
                    folded.append(statement)
    return tuple(folded)


def _fold_statement(
    statement: Statement, env: dict[str, Expression], functions: Functions
) -> Block:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, env, functions)),)
        case Assign(name, value):
            value = _fold_expression(value, env, functions)
            env[name] = value if isinstance(value, Constant) else Name(name)
            return () if isinstance(value, Constant) else (Assign(name, value),)
        case Loop(name, body):
            return (
                Loop(
                    name,
                    fold_constants(
                        body, {**env, name: Name(name), "loop": Name("loop")}, functions
                    ),
                ),
            )
        case Generation(body):
            return (Generation(fold_constants(body, env, functions)),)
    return _fold_branch(statement, env, functions)


def _fold_branch(
    branch: Branch, env: dict[str, Expression], functions: Functions
) -> Block:
    test = _fold_expression(branch.test, env, functions)
    if isinstance(test, Constant):
        return fold_constants(branch.yes if test.value else branch.no, env, functions)
    true_env, false_env = dict(env), dict(env)
    if_true = fold_constants(branch.yes, true_env, functions)
    if_false = fold_constants(branch.no, false_env, functions)

    # A name that differs between the branches is no longer constant, so both must assign it at render time.
    for name in true_env | false_env:
        if true_env.get(name) == false_env.get(name):
            env[name] = true_env[name]
        else:
            env[name] = Name(name)
            if_true += (Assign(name, true_env.get(name, Constant(None))),)
            if_false += (Assign(name, false_env.get(name, Constant(None))),)
    return (Branch(test, if_true, if_false),)


def _fold_expression(
    node: Expression, env: Mapping[str, Expression], functions: Functions
) -> Expression:
    def fold_children(*children: Expression) -> tuple[Expression, ...]:
        return tuple(_fold_expression(child, env, functions) for child in children)

    match node:
        case Name(name):
            if name not in env:
                raise TemplateError(f"The name {name} is not defined.")
            return env[name]
        case Conditional():
            test, then, orelse = fold_children(node.test, node.yes, node.no)
            return (
                (then if test.value else orelse)
                if isinstance(test, Constant)
                else Conditional(test, then, orelse)
            )
        case BoolOp(short_circuit_on):
            left, right = fold_children(node.left, node.right)
            if isinstance(left, Constant):
                return left if bool(left.value) == short_circuit_on else right
            return BoolOp(short_circuit_on, left, right)
        case Call(function):
            if function not in functions:
                raise TemplateError(f"There is no filter {function}.")
            args = fold_children(*node.arguments)
            if not all(isinstance(arg, Constant) for arg in args):
                return Call(function, args)
            try:
                return Constant(functions[function](*(arg.value for arg in args)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"{function} can't be applied: {error}") from None
    return node


def _compile_action(node: Block | Statement, functions: Functions) -> Action:
    match node:
        case (single_statement,):
            return _compile_action(single_statement, functions)
        case tuple():
            return _chain_actions(
                [_compile_action(statement, functions) for statement in node]
            )
        case Output(Constant(value)):
            text = as_text(value)
            return lambda scope, buffer: buffer.write(text)
        case Output():
            value = _compile_expression(node.value, functions)
            return lambda scope, buffer: buffer.write(as_text(value(scope)))
        case Assign(name):
            value = _compile_expression(node.value, functions)
            return lambda scope, buffer: scope.update({name: value(scope)})
        case Branch():
            test = _compile_expression(node.test, functions)
            then = _compile_action(node.yes, functions)
            orelse = _compile_action(node.no, functions)
            return lambda scope, buffer: (then if test(scope) else orelse)(
                scope, buffer
            )
        case Generation(body):
            return _track_generation_span(_compile_action(body, functions))
    raise TemplateError("The messages can be looped over only once, at the top level.")


def _chain_actions(actions: Sequence[Action]) -> Action:
    def run(scope: Scope, buffer: RenderBuffer) -> None:
        for action in actions:
            action(scope, buffer)

    return run


def _track_generation_span(body: Action) -> Action:
    def run(scope: Scope, buffer: RenderBuffer) -> None:
        start = buffer.length
        num_spans = len(buffer.generated)
        body(scope, buffer)
        buffer.generated[num_spans:] = [(start, buffer.length)]

    return run


def _compile_expression(
    node: Expression, functions: Functions
) -> Callable[[Scope], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return operator.itemgetter(name)
        case Conditional():
            test, then, orelse = (
                _compile_expression(child, functions)
                for child in (node.test, node.yes, node.no)
            )
            return lambda scope: then(scope) if test(scope) else orelse(scope)
        case BoolOp(short_circuit_on):
            left = _compile_expression(node.left, functions)
            right = _compile_expression(node.right, functions)
            return lambda scope: (
                left_value
                if bool(left_value := left(scope)) == short_circuit_on
                else right(scope)
            )
    function = functions[node.function]
    args = [_compile_expression(arg, functions) for arg in node.arguments]
    return lambda scope: function(*[arg(scope) for arg in args])
