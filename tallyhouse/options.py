"""Generate command-line options from a job's type hints, so parameters are declared only once."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin


def add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    """Register a parameter as ``--name``. A dataclass expands to one option per field."""
    if is_dataclass(type_hint):
        for field in fields(type_hint):
            add_option(parser, field.name, field.type, getattr(default, field.name))
    else:
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help=f"default: {default}",
            **_argparse_kwargs(type_hint),
        )


def get_option_value(options: argparse.Namespace, name: str, type_hint: Any) -> Any:
    """Return the parsed value of a parameter registered with :func:`add_option`."""
    if is_dataclass(type_hint):
        return type_hint(
            **{field.name: getattr(options, field.name) for field in fields(type_hint)}
        )
    return getattr(options, name)


def _argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    if get_origin(type_hint) is UnionType:
        return _argparse_kwargs(get_args(type_hint)[0])
    if get_origin(type_hint) is Sequence:
        (item_type,) = get_args(type_hint)
        return {
            "nargs": "*",
            "type": json.loads if get_origin(item_type) else item_type,
        }
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if type_hint is date else type_hint}
