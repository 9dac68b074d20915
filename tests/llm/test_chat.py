"""Tests for the chat template compiler and conversation formatting. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat.compiler import FUNCTIONS, fold_constants
from tallyhouse.llm.chat.formatting import format_conversations
from tallyhouse.llm.chat.markup import (
    CONTROL_STRINGS,
    FOREIGN_MARKERS,
    compile_chat_template,
    parse_turns,
    unescape,
)
from tallyhouse.llm.chat.syntax import Constant, Output, TemplateError, parse
from tallyhouse.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "<", "|", "s>", "\n", " ", "é😀"]),
    max_size=8,
).map("".join)


def messages(*turns: tuple[str, str]) -> list[dict]:
    return [{"role": role, "content": content} for role, content in turns]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def each(body: str) -> str:
    return (
        compile_chat_template(wrap_in_message_loop(body))
        .render(messages(("user", " Hi "), ("bot", "")))
        .text
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ '<' + m.content | trim | upper + '>' }}", "<HI><>"),
        (
            "{{ m['role'][0] ~ loop.index ~ '/' ~ loop.length }}{{ ',' if not loop.last }}",
            "u1/2,b2/2",
        ),
        (
            "{{ m.content or 'silence' }}{{ m.missing | default(1 + 5 % 3 - 1) }}",
            " Hi 2silence2",
        ),
        (
            "{% if m.role == 'x' %}1{% elif m.role in ['user', 'y'] and loop.first %}2{% else %}3{% endif %}",
            "23",
        ),
        (
            "{% set tag = 'A' %}{% if m.role not in ['user'] %}{% set tag = 'B' %}{% endif %}{{ tag }}",
            "AB",
        ),
        ("  {{- '}}\\n' -}}  {# {{ ignored }} #}.", "}}\n.}}\n."),
        ("{{ m.__class__ }}{{ m.role.__class__.__mro__ }}{{ loop.get }}", ""),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert each(body) == expected


def test_constant_folding_produces_single_output_node():
    source = "a{% set n = 1 + 2 %}{% if n > 2 and flag %}{{ 'b' ~ n | default(0) }}{% else %}{{ unknown }}{% endif %}c"
    assert fold_constants(parse(source), {"flag": Constant(True)}, FUNCTIONS) == (
        Output(Constant("ab3c")),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ open('x') }}",
        "{{ m.role.upper() }}",
        "{{ __import__ }}",
        "{{ m | attr('x') }}",
        "{{ 'a' * 9 }}",
        "{{ '%9999999999d' % 1 }}",
        "{{ 1 % 0 }}",
        "{% include 'x' %}",
        "{% if true %}",
        "{{ m.role",
        "{{ }}",
        "{% for other in messages %}{% endfor %}",
    ],
)
def test_rejects_unsupported_or_invalid_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        compile_chat_template(wrap_in_message_loop(body))


def test_max_value_length_stops_exponential_string_growth(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.chat.compiler.MAX_VALUE_LENGTH", 1000)
    with pytest.raises(TemplateError, match="1000 characters"):
        each("{% set a = 'x' %}" + "{% set a = a ~ a %}" * 60)


def test_add_generation_prompt_appends_assistant_header():
    text = (
        compile_chat_template(add_generation_prompt=True)
        .render(messages(("user", "Hi")))
        .text
    )
    assert text == "<s><|turn|>user<|says|>Hi<|end|>\n<|turn|>assistant<|says|>"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        ),
        max_size=4,
    )
)
def test_escaping_prevents_marker_injection_and_round_trips(turns):
    rendering = compile_chat_template().render(messages(*turns))
    text = rendering.text
    assert parse_turns(text) == turns
    assert [text.count(marker) for marker in ("<s>", "</s>", "<|end|>")] == [
        1,
        1,
        len(turns),
    ]
    assert not any(marker in text for marker in FOREIGN_MARKERS)
    loss_span_texts = [unescape(text[start:end]) for start, end in rendering.generated]
    assert loss_span_texts == [
        content for role, content in turns if role == "assistant"
    ]


def test_turns_with_nulls_and_ties_are_ordered_deterministically(spark):
    long_text = generate_text(0, 200_000)
    ordered_turns = [
        (0, "user", long_text),
        (1, None, "a"),
        (1, "user", None),
        (1, "user", "b"),
        (1, "user", "b"),
    ]
    rows = [
        *((7, *turn) for turn in reversed(ordered_turns)),
        (None, 5, "user", "y"),
        (None, None, "assistant", "😀z"),
    ]
    parts = format_conversations(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA)),
        compile_chat_template(),
    ).collect()
    expected = [
        (7, 0, [(role or "", text or "") for _, role, text in ordered_turns], []),
        (None, 0, [("user", "y")], []),
        (None, 1, [("assistant", "😀z")], [(25, 27)]),
    ]
    assert_rows(
        [
            (part.conv_id, part.first_turn, parse_turns(part.text), part.loss_spans)
            for part in parts
        ],
        expected,
    )


def test_long_conversation_parts_concatenate_to_full_rendering(spark):
    template = compile_chat_template(
        "["
        + wrap_in_message_loop("{{ loop.index ~ m.content ~ (',' if not loop.last) }}")
        + "]"
    )
    rows = [
        (1, turn, "user", f"t{turn}")
        for turn in sorted([*range(-30, 200, 3), *[50] * 40])
    ]
    turns = create_small_df(spark, rows, TURNS_SCHEMA).repartition(3)
    parts = format_conversations(turns, template, 8).orderBy("first_turn").collect()
    assert max(part.text.count("t") for part in parts) == 8
    assert (
        "".join(part.text for part in parts)
        == template.render(messages(*(row[2:] for row in rows))).text
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        format_conversations(
            create_small_df(spark, [], TURNS_SCHEMA), compile_chat_template()
        ),
        [],
    )
