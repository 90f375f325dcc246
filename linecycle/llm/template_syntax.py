"""Parser and AST for the chat template language, a sandboxed subset of Jinja.

A template is text with the following tags. A ``-`` inside a tag delimiter strips the whitespace on that side::

    {{ expression }}                                   {# comment #}
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}         exactly once, at the top level
    {% generation %} {% endgeneration %}               marks the text the model is trained to generate

Expressions support strings, integers, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``, ``a | filter``,
``a if test else b``, ``and``, ``or``, ``not`` and the operators in ``_PRECEDENCE_LEVELS``. There are no calls,
assignments, multiplication or includes, so rendering always terminates and output size is linear in input size.
"""

import ast
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

_STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_PATTERN = re.compile(
    rf"""\{{#.*?#\}}|\{{\{{(?:{_STRING_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%\}}""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox doesn't support."""


@dataclass(frozen=True)
class Node:
    """A node in the template AST.

    ================  ====================  ==========================
    ``kind``          ``value``             ``children``
    ================  ====================  ==========================
    constant          literal value
    name              identifier
    apply             operator or filter    operands
    and, or                                 both operands
    choice                                  condition, then, else
    output                                  an expression
    block                                   statements
    generation                              a block
    loop              loop variable name    a block
    ================  ====================  ==========================
    """

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse a template and return its root block node."""
    block, _ = _parse_block(_tokenize_template(source), until=())
    return block


class _TokenStream(deque[str]):
    """The unconsumed tokens of a single tag."""

    def accept(self, *expected: str) -> str | None:
        return self.popleft() if self and self[0] in expected else None

    def expect(self, expected: str) -> None:
        if not self.accept(expected):
            raise TemplateError(f"expected {expected!r} before {' '.join(self)!r}")

    def name(self) -> str:
        if not (self and self[0].isidentifier()):
            raise TemplateError(f"expected a name or a value before {' '.join(self)!r}")
        return self.popleft()

    def end(self) -> None:
        if self:
            raise TemplateError(f"unexpected {' '.join(self)!r}")


def _tokenize_template(source: str) -> Iterator[Node | _TokenStream]:
    """Yield output nodes for literal text and ``{{ }}`` tags, and token streams for ``{% %}`` tags."""
    tags = _TAG_PATTERN.findall(source)
    for previous_tag, text, tag in zip(
        ["", *tags], _TAG_PATTERN.split(source), [*tags, ""]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield Node(
            "output",
            children=(Node("constant", text.rstrip() if tag[2:3] == "-" else text),),
        )
        tokens = _TokenStream(
            _TOKEN_PATTERN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
        )
        if tag.startswith("{{"):
            yield Node("output", children=(_parse_full_expression(tokens),))
        elif tag.startswith("{%"):
            yield tokens


def _parse_block(
    tags: Iterator[Node | _TokenStream], until: tuple[str, ...]
) -> tuple[Node, _TokenStream]:
    """Parse statements up to the first tag starting with a keyword in ``until``, and return the block and that tag."""
    statements = []
    for tag in tags:
        if isinstance(tag, _TokenStream) and tag and tag[0] in until:
            if tag[0] != "elif" and len(tag) > 1:
                raise TemplateError(f"nothing may follow {tag[0]!r} in its tag")
            return Node("block", children=tuple(statements)), tag
        statements.append(tag if isinstance(tag, Node) else _parse_statement(tag, tags))
    if until:
        raise TemplateError(f"{until[-1]!r} is missing")
    return Node("block", children=tuple(statements)), _TokenStream()


def _parse_statement(tag: _TokenStream, tags: Iterator[Node | _TokenStream]) -> Node:
    if tag.accept("if"):
        return _parse_if(tag, tags)
    match list(tag):
        case ["for", name, "in", "messages"] if name.isidentifier():
            return Node("loop", name, (_parse_block(tags, ("endfor",))[0],))
        case ["generation"]:
            return Node(
                "generation", children=(_parse_block(tags, ("endgeneration",))[0],)
            )
    raise TemplateError(f"unknown or misplaced tag {' '.join(tag)!r}")


def _parse_if(tag: _TokenStream, tags: Iterator[Node | _TokenStream]) -> Node:
    condition = _parse_full_expression(tag)
    then_branch, closing_tag = _parse_block(tags, ("elif", "else", "endif"))
    if closing_tag.accept("elif"):
        else_branch = _parse_if(closing_tag, tags)
    else:
        else_branch = (
            _parse_block(tags, ("endif",))[0]
            if closing_tag.accept("else")
            else Node("block")
        )
    return Node("choice", children=(condition, then_branch, else_branch))


def _parse_full_expression(tokens: _TokenStream) -> Node:
    node = _parse_expression(tokens)
    tokens.end()
    return node


def _parse_expression(tokens: _TokenStream) -> Node:
    node = _parse_logical(tokens, "or")
    if tokens.accept("if"):
        condition = _parse_logical(tokens, "or")
        tokens.expect("else")
        return Node("choice", children=(condition, node, _parse_expression(tokens)))
    return node


def _parse_logical(tokens: _TokenStream, op: str) -> Node:
    node = _parse_logical(tokens, "and") if op == "or" else _parse_not(tokens)
    return (
        Node(op, children=(node, _parse_logical(tokens, op)))
        if tokens.accept(op)
        else node
    )


def _parse_not(tokens: _TokenStream) -> Node:
    return (
        Node("apply", "not", (_parse_not(tokens),))
        if tokens.accept("not")
        else _parse_binary(tokens, 0)
    )


def _parse_binary(tokens: _TokenStream, level: int) -> Node:
    if level == len(_PRECEDENCE_LEVELS):
        return _parse_postfix(tokens)
    node = _parse_binary(tokens, level + 1)
    while op := tokens.accept(*_PRECEDENCE_LEVELS[level]):
        node = Node("apply", op, (node, _parse_binary(tokens, level + 1)))
    return node


def _parse_postfix(tokens: _TokenStream) -> Node:
    node = _parse_atom(tokens)
    while op := tokens.accept(".", "[", "|"):
        if op == "|":
            node = Node("apply", f"|{tokens.name()}", (node,))
        elif op == ".":
            node = Node("apply", "[]", (node, Node("constant", tokens.name())))
        else:
            node = Node("apply", "[]", (node, _parse_expression(tokens)))
            tokens.expect("]")
    return node


def _parse_atom(tokens: _TokenStream) -> Node:
    if tokens.accept("("):
        node = _parse_expression(tokens)
        tokens.expect(")")
        return node
    if tokens and re.fullmatch(rf"{_STRING_PATTERN}|[0-9]+", tokens[0], re.DOTALL):
        try:
            return Node(
                "constant", ast.literal_eval(tokens.popleft().replace("\n", r"\n"))
            )
        except SyntaxError as exc:
            raise TemplateError(f"malformed value: {exc.text}") from exc
    name = tokens.name()
    return (
        Node("constant", _LITERALS[name]) if name in _LITERALS else Node("name", name)
    )
