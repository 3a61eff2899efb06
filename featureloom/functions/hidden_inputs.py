"""Detect data that a function reads from outside its arguments, which the feature identity would not capture."""

from __future__ import annotations

import dis
import inspect
import sys
from collections.abc import Hashable, Iterator
from types import CodeType, FunctionType
from typing import Any

# Packages whose constants, such as `numpy.pi`, are stable across runs.
TRUSTED_PACKAGES = ("numpy", "pandas", "pyarrow", "pyspark", __name__.partition(".")[0])


def find_hidden_inputs(func: FunctionType) -> list[str]:
    """List the closure variables, global data, module or class data and untrusted imports that a function uses."""
    hidden_inputs = set(func.__code__.co_freevars)
    for instructions in _iter_instructions(func.__code__):
        for index, instr in enumerate(instructions):
            if instr.opname == "IMPORT_NAME" and not _is_library(instr.argval):
                hidden_inputs.add(instr.argval)
            elif instr.opname == "LOAD_GLOBAL" and instr.argval in func.__globals__:
                path = instr.argval
                value = func.__globals__[instr.argval]
                owner = None
                for next_instr in instructions[index + 1 :]:
                    if next_instr.opname != "LOAD_ATTR" or not (
                        inspect.ismodule(value) or callable(value)
                    ):
                        break
                    path, value, owner = (
                        f"{path}.{next_instr.argval}",
                        getattr(value, next_instr.argval, None),
                        value,
                    )
                if not _is_code_or_constant(value, owner):
                    hidden_inputs.add(path)
    return sorted(hidden_inputs)


def _iter_instructions(code: CodeType) -> Iterator[list[dis.Instruction]]:
    yield [
        instr for instr in dis.get_instructions(code) if instr.opname != "EXTENDED_ARG"
    ]
    for const in code.co_consts:
        if isinstance(const, CodeType):
            yield from _iter_instructions(const)


def _is_code_or_constant(value: Any, owner: Any) -> bool:
    if inspect.ismodule(value):
        return _is_library(value.__name__)
    owner_module = (
        owner.__name__ if inspect.ismodule(owner) else getattr(owner, "__module__", "")
    )
    return callable(value) or (
        _is_library(owner_module) and isinstance(value, Hashable)
    )


def _is_library(module: str) -> bool:
    return module.partition(".")[0] in (*TRUSTED_PACKAGES, *sys.stdlib_module_names)
