"""Tests for template syntax, constant folding and sandboxing, using synthetic messages."""

import pytest

from linecycle.llm.template_compiler import compile_template, fold
from linecycle.llm.template_syntax import Node, TemplateError, parse

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "😀!"},
]
EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def rendered(source: str, **constants: object) -> tuple[str, list[tuple[int, int]]]:
    return compile_template(source, constants).render(MESSAGES, 0, len(MESSAGES))


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("{{ '<' + m['content'] | trim | upper + '>' }}", "<HI><😀!>"),
        (
            "{{ loop.index ~ '/' ~ loop.length }}{{ '' if loop.last else ',' }}",
            "1/2,2/2",
        ),
        (
            "{% if loop.index0 % 2 == 1 %}a{% elif m.role != 'user' %}b{% else %}c{% endif %}",
            "ca",
        ),
        ("{{ not loop.first and 'x' or 'y' }}{{ none }}", "yx"),
        ("{{ 9 - 2 - (m.content | length) }}{{ 'ss' in m.role }}", "3False5True"),
        (" a {#- {{ no }} -#} \n{{ '}}%}' }} {{- \"it's\\n\" -}} ", " a}}%}it's\n" * 2),
        ("{{ loop.first or m.content[1] }}", "True!"),
    ],
)
def test_renders_expressions_and_tags(body, text):
    assert rendered(wrap_in_message_loop(body))[0] == text


def test_generation_tags_yield_code_point_spans_and_merge_when_nested():
    body = "{% generation %}{{ m.content }}{% generation %}.{% endgeneration %}{% endgeneration %}|"
    assert rendered("😀" + wrap_in_message_loop(body)) == (
        "😀 Hi .|😀!.|",
        [(1, 6), (7, 10)],
    )


def test_constants_are_folded_into_single_literal():
    source = "a{{ bos + 'b' | upper }}{% if 1 + 1 == 3 and m %}{{ m }}{% else %}c{% endif %}{{ bos or m }}{{ m }}"
    literal = Node("constant", "a<s>Bc<s>")
    variable = Node("name", "m")
    expected = Node(
        "block",
        children=(
            Node("output", children=(literal,)),
            Node("output", children=(variable,)),
        ),
    )
    assert fold(parse(source), {"bos": "<s>"}, frozenset({"m"})) == expected


def test_partial_renders_concatenate_to_full_output():
    template = compile_template(
        "["
        + wrap_in_message_loop("{{ loop.index }}{{ m.role if loop.last else '' }}")
        + "]",
        {},
    )
    parts = [
        template.render([message], offset, 2)[0]
        for offset, message in enumerate(MESSAGES)
    ]
    assert parts == ["[1", "2assistant]"]


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.__class__ }}"),
        wrap_in_message_loop("{{ m.content.format }}"),
        wrap_in_message_loop("{{ open('x') }}"),
        wrap_in_message_loop("{{ 'x' * 999999999 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{{ m | eval }}"),
        wrap_in_message_loop("{{ messages }}"),
        wrap_in_message_loop("{% include 'x' %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{{ m"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop(EMPTY_LOOP_TEMPLATE),
        EMPTY_LOOP_TEMPLATE + EMPTY_LOOP_TEMPLATE,
        EMPTY_LOOP_TEMPLATE + "{{ m }}",
        EMPTY_LOOP_TEMPLATE + "{% endif %}",
        "no loop",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        rendered(source)
