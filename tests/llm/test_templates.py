"""Tests for template compilation and rendering, using synthetic chat turns."""

import pytest

from skyledger.llm.templates import Node, Template, TemplateError

LOOP = "{% for message in messages %}{% endfor %}"
TURNS = [
    {"role": role, "content": text}
    for role, text in (("user", " hi "), ("assistant", "😀 yes"), ("user", ""))
]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 'a' ~ 1 ~ none }}{{ 7 - 2 - 1 }}{{ 1 + 7 % 4 }}", "a144"),
        ("{{ 'x' + message.content | trim | upper }}", "xHI"),
        (
            "{{ message['role'][-1] }}{{ message.missing | default('-') }}{{ [1, 2][5] }}",
            "r-",
        ),
        (
            "{{ 'a' if not loop.first or false else 'b' }}{{ 0 or '' or 'c' }}{{ 1 and 2 }}{{ 'd' if false }}",
            "bc2",
        ),
        (
            "{% if loop.index == 2 %}a{% elif message.role in ['user'] %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% for x in 'ab' %}{{ loop.index0 }}{{ x }}{{ ',' if not loop.last }}{% endfor %}",
            "0a,1b",
        ),
        ("{% for x in 'ab' %}{{ loop.length }}{% endfor %}{{ loop.length }}", "221"),
        (
            "{% set x = 1 %}{% if true %}{% set x = message.role %}{{ x }}{% endif %}{{ x }}",
            "user1",
        ),
        ("a \n{{- '}} {% \\n' -}}\n b {#- it's {{ gone }} #} c", "a}} {% \nb c"),
        ("{{ message.__class__ }}{{ message.content.upper }}{{ ''['__class__'] }}", ""),
    ],
)
def test_template_renders_expected_output(source, expected):
    template = Template.compile(
        "{% for message in messages %}" + source + "{% endfor %}"
    )
    assert template.render(TURNS[:1]).text == expected


@pytest.mark.parametrize(
    "source",
    [
        "",
        LOOP + LOOP,
        "{% for a in messages %}" + LOOP + "{% endfor %}",
        *[
            LOOP + suffix
            for suffix in (
                "{{ messages }}",
                "{{ open }}",
                "{{ __import__('os') }}",
                "{{ 'a'.upper() }}",
                "{{ 'a' | eval }}",
                "{{ 'a' * 99 }}",
                "{{ '%9d' % 1 }}",
                "{{ 1 + }}",
                r"{{ '\x' }}",
                "{{ " + "(" * 1000 + "1" + ")" * 1000 + " }}",
                "{{ 1",
                "{{ 1 %}",
                "{% if true %}",
                "{% endif %}",
                "{% include 'file' %}",
            )
        ],
    ],
)
def test_compile_rejects_malformed_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template.compile(source)


def test_constants_are_folded_into_single_text_node():
    source = (
        "a{% set b = bos | upper %}{{ b ~ (1 + 1) }}{% if debug %}{{ undefined }}{% else %}c{% endif %}"
        + LOOP
    )
    head, loop = Template.compile(source, {"bos": "<s>", "debug": False}).tree.children
    assert (
        head == Node("emit", children=(Node("constant", "a<S>2c"),))
        and loop.kind == "for"
    )


@pytest.mark.parametrize("operator", ["or", "and"])
def test_deeply_nested_operand_is_evaluated_once(operator):
    calls = []
    nested = "(" * 12 + "message.role | noted" + f" {operator} message.role)" * 12
    source = "{% for message in messages %}{{ " + nested + " }}{% endfor %}"
    template = Template.compile(
        source, filters={"noted": lambda value: calls.append(value) or value}
    )
    assert (template.render(TURNS[:1]).text, len(calls)) == ("user", 1)


def test_chunked_rendering_matches_full_rendering():
    template = Template.compile(
        "^{% for turn in messages %}{{ loop.index }}/{{ loop.length }}{% generation %}{% generation %}"
        "{{ turn.content }}{% endgeneration %}{% endgeneration %}{% endfor %}$",
        {"turn": "hidden by the loop"},
    )
    rendered = template.render(TURNS)
    assert rendered.text == "^1/3 hi 2/3😀 yes3/3$"
    assert [rendered.text[start:end] for start, end in rendered.generated] == [
        " hi ",
        "😀 yes",
    ]
    assert (
        "".join(
            template.render([turn], offset, 3).text for offset, turn in enumerate(TURNS)
        )
        == rendered.text
    )
