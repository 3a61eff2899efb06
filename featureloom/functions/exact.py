"""Exact JSON encoding of parameters, so that different parameters never share a feature identity."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Mapping
from datetime import date, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import numpy as np


def to_json_value(value: Any) -> Any:
    """Convert a value to JSON-serializable types, raising TypeError if it cannot be represented exactly.

    Supports native JSON types, dates, times, timedeltas, decimals, and NumPy scalars and arrays.
    """
    if type(value) is np.ndarray or isinstance(value, np.generic):
        if not value.dtype.hasobject:
            return {
                "$array": [
                    value.dtype.descr,
                    value.shape,
                    hashlib.sha256(value.tobytes()).hexdigest(),
                ]
            }
    elif value is None or isinstance(value, (bool, int, float, str)):
        return value
    elif isinstance(value, (list, tuple)):
        return [to_json_value(element) for element in value]
    elif isinstance(value, Mapping):
        if all(isinstance(key, str) and not key.startswith("$") for key in value):
            return {key: to_json_value(element) for key, element in value.items()}
    elif isinstance(value, (date, time, timedelta, Decimal)):
        return {f"${type(value).__name__}": str(value)}
    hint = "; wrap it in a UserFunction with a version" if callable(value) else ""
    raise TypeError(
        f"a parameter of type {type(value).__name__} cannot be identified exactly{hint}"
    )


def qualified_name(obj: Callable, namespace: str | None = None) -> str:
    """Return a function or class name prefixed with `namespace`, which defaults to its module.

    For `__main__`, the script's file stem is used as the module name.
    """
    module = obj.__module__
    if module == "__main__":
        module = Path(getattr(sys.modules[module], "__file__", module)).stem
    return f"{namespace or module}.{obj.__qualname__}"
