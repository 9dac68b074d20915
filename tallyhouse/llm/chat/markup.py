"""The standard chat markup, with escaping to prevent control string injection."""

import re
from collections.abc import Sequence

from tallyhouse.llm.chat.compiler import Template, as_text, compile_template

MARKERS = {
    "bos": "<s>",
    "eos": "</s>",
    "turn": "<|turn|>",
    "says": "<|says|>",
    "end": "<|end|>",
}

# Markers from other common chat formats, which must also be escaped.
FOREIGN_MARKERS = (
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)
CONTROL_STRINGS = (*MARKERS.values(), *FOREIGN_MARKERS)

STANDARD_TEMPLATE = """
{{- bos }}
{%- for message in messages %}
    {{- turn ~ message.role | escape ~ says }}
    {%- if message.role == 'assistant' %}
        {%- generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else %}
        {{- message.content | escape }}
    {%- endif %}
    {{- end ~ '\\n' }}
{%- endfor %}
{{- turn ~ 'assistant' ~ says if add_generation_prompt else eos -}}
"""

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    "(.*?)".join(re.escape(MARKERS[name]) for name in ("turn", "says", "end")),
    re.DOTALL,
)


def compile_chat_template(
    source: str = STANDARD_TEMPLATE,
    control_strings: Sequence[str] = CONTROL_STRINGS,
    **constants: object,
) -> Template:
    """Compile ``source`` with ``MARKERS``, ``add_generation_prompt`` (default false) and ``constants`` in scope.

    An ``escape`` filter doubles backslashes and inserts one after the first character of each control string.
    """
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise ValueError(
            "A control string needs two characters or more, and no backslash."
        )
    first_char_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    filters = {"escape": lambda value: pattern.sub(r"\g<0>\\", as_text(value))}
    return compile_template(
        source, {**MARKERS, "add_generation_prompt": False, **constants}, filters
    )


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the standard template's output into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
