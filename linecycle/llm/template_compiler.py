"""Compile chat templates by folding constants and converting the remaining AST to nested Python closures."""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from linecycle.llm.template_syntax import Node, TemplateError, parse


def _to_output_string(value: object) -> str:
    return "" if value is None else str(value)


# Allowlist of template operations. Templates can access items, but never the attributes of a Python object.
_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _to_output_string(left) + _to_output_string(right),
    "%": lambda number, divisor: operator.index(number) % divisor,
    "[]": operator.getitem,
    "|trim": str.strip,
    "|upper": str.upper,
    "|lower": str.lower,
    "|capitalize": str.capitalize,
    "|length": len,
}


class RenderBuffer:
    """Accumulates rendered text and the code point spans of its generation blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[Mapping[str, object], RenderBuffer], object]


@dataclass(frozen=True)
class Template:
    """A compiled template, with closures for the sections before, inside and after the message loop."""

    opening: Closure
    per_message: Closure
    closing: Closure
    message_name: str

    def render(
        self, messages: list[dict[str, str]], offset: int, total: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and generation spans for a slice starting at ``offset`` in a ``total``-message conversation.

        No state is carried between messages, so concatenating consecutive rendered slices gives the full conversation.
        """
        out = RenderBuffer()
        if offset == 0:
            self.opening({}, out)
        for index, message in enumerate(messages, offset + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            self.per_message({self.message_name: message, "loop": loop}, out)
        if offset + len(messages) == total:
            self.closing({}, out)
        return "".join(out.pieces), out.spans


def compile_template(source: str, constants: Mapping[str, object]) -> Template:
    """Compile a template. It may reference only ``constants`` and, inside the loop, the loop variable and ``loop``."""
    statements = parse(source).children
    loop_indices = [
        index for index, statement in enumerate(statements) if statement.kind == "loop"
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, outside all other tags"
        )
    loop = statements[loop_indices[0]]

    def compile_block(block: tuple[Node, ...], *variables: str) -> Closure:
        return _compile_node(
            fold(Node("block", children=block), constants, frozenset(variables)),
            marking=False,
        )

    opening = compile_block(statements[: loop_indices[0]])
    closing = compile_block(statements[loop_indices[0] + 1 :])
    return Template(
        opening, compile_block(loop.children, loop.value, "loop"), closing, loop.value
    )


def fold(
    node: Node, constants: Mapping[str, object], variables: frozenset[str]
) -> Node:
    """Constant-fold expressions that don't depend on ``variables``, remove dead branches and merge adjacent text."""
    children = tuple(fold(child, constants, variables) for child in node.children)
    match node.kind, children:
        case "name", _ if node.value not in variables:
            if node.value not in constants:
                raise TemplateError(f"unknown name {node.value!r}")
            return Node("constant", constants[node.value])
        case "apply", _ if node.value not in _OPERATIONS:
            raise TemplateError(f"unknown filter {node.value[1:]!r}")
        case "apply", _ if all(child.kind == "constant" for child in children):
            return Node(
                "constant",
                _apply_operation(node.value, [child.value for child in children]),
            )
        case "and" | "or", (Node(kind="constant") as left, right):
            return right if bool(left.value) == (node.kind == "and") else left
        case "choice", (Node(kind="constant") as condition, then_branch, else_branch):
            return then_branch if condition.value else else_branch
        case "block", _:
            return Node("block", children=_merge_adjacent_text(children))
        case "loop", _:
            raise TemplateError("a loop cannot stand inside another tag")
    return replace(node, children=children)


def _merge_adjacent_text(statements: Iterable[Node]) -> tuple[Node, ...]:
    flattened = (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "block" else [outer])
    )
    merged = []
    for statement in flattened:
        text = _get_constant_text(statement)
        if text and merged and _get_constant_text(merged[-1]):
            merged[-1] = Node(
                "output",
                children=(Node("constant", _get_constant_text(merged[-1]) + text),),
            )
        elif text != "":
            merged.append(statement)
    return tuple(merged)


def _get_constant_text(statement: Node) -> str | None:
    is_constant = (
        statement.kind == "output" and statement.children[0].kind == "constant"
    )
    return _to_output_string(statement.children[0].value) if is_constant else None


def _apply_operation(operation: str, operands: list[object]) -> object:
    try:
        return _OPERATIONS[operation](*operands)
    except (TypeError, LookupError, ZeroDivisionError) as exc:
        raise TemplateError(f"{operation} failed: {exc!r}") from exc


def _compile_node(node: Node, marking: bool) -> Closure:
    """Compile an expression or statement to a closure. ``marking`` is true inside an enclosing generation block."""
    value = node.value
    children = [
        _compile_node(child, marking or node.kind == "generation")
        for child in node.children
    ]

    def render_block(scope: Mapping[str, object], out: RenderBuffer) -> None:
        for child in children:
            child(scope, out)

    def render_generation(scope: Mapping[str, object], out: RenderBuffer) -> None:
        start = out.length
        render_block(scope, out)
        out.spans.append((start, out.length))

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope[value],
        "apply": lambda scope, out: _apply_operation(
            value, [child(scope, out) for child in children]
        ),
        "and": lambda scope, out: children[0](scope, out) and children[1](scope, out),
        "or": lambda scope, out: children[0](scope, out) or children[1](scope, out),
        "choice": lambda scope, out: children[1 if children[0](scope, out) else 2](
            scope, out
        ),
        "output": lambda scope, out: out.write(
            _to_output_string(children[0](scope, out))
        ),
        "block": render_block,
        "generation": render_block if marking else render_generation,
    }[node.kind]
