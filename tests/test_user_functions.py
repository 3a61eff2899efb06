"""Tests that a persisted UserFunction feature is reused only when the function, version and arguments match."""

import json
import math
import os
import subprocess
import sys
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path
from types import ModuleType

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, array_min, lit

from featureloom import (
    FrameFunction,
    GroupAverage,
    SeriesFunction,
    UserFunction,
    on_arrays,
    run_features,
)
from featureloom.functions.exact import to_json_value
from tests.comparing import column

FACTOR = 1
config = ModuleType("config")
config.SCALE = 1


class Settings:
    SCALE = 1


def highest(frame, factor=1):
    return array_max(frame) * factor


def lowest(frame, factor=1):
    return array_min(frame) * factor


def weighted(frame, weights):
    return frame[-1] * weights.sum()


def scaled_by_constant(frame):
    return aggregate(frame, lit(0.0), lambda total, value: total + value * FACTOR)


def scaled_by_module(frame):
    return frame[0] * config.SCALE


def scaled_by_class(frame):
    return frame[0] * Settings.SCALE


def scaled_by_lookup(frame, name="SCALE"):
    return frame[0] * getattr(config, name)


def scaled_by_import(frame):
    from config import SCALE

    return frame[0] * SCALE


def scaled_by_environment(frame):
    return frame[0] * float(os.environ["SCALE"])


def scaled_by_mathematics(frame):
    return frame[0] * math.tau / np.pi


def make_module(name, source):
    module = ModuleType(name)
    vars(module).update(F=F, GroupAverage=GroupAverage)
    exec(source, vars(module))
    return module


def make_closure(weights):
    def inner(frame):
        return frame[-1] * weights.sum()

    return inner


def identifier_of(function):
    feature = FrameFunction("out", "g", "day", "x", function, window=2)
    return feature.identifier(dict.fromkeys(feature.inputs, ""))


def test_recomputes_changed_function_and_loads_unchanged_function(table, registry):
    df = table(
        "g string, day date, x int", [("a", date(2020, 1, n), n * n) for n in (1, 2, 3)]
    )
    modified_weights = np.ones(2000)
    modified_weights[1000] = 1001
    cases = [
        (UserFunction(highest, 1), "calculated", [4, 9]),
        (UserFunction(highest, 1, {"factor": 1}), "loaded", [4, 9]),
        (UserFunction(highest, 1, {"factor": 100}), "calculated", [400, 900]),
        (UserFunction(highest, 2), "calculated", [4, 9]),
        (UserFunction(lowest, 1), "calculated", [1, 4]),
        (
            UserFunction(on_arrays(weighted), 1, {"weights": np.ones(2000)}),
            "calculated",
            [8000, 18000],
        ),
        (
            UserFunction(on_arrays(weighted), 1, {"weights": modified_weights}),
            "calculated",
            [12000, 27000],
        ),
    ]
    for function, expected_method, expected_values in cases:
        run = run_features(
            df, [FrameFunction("out", "g", "day", "x", function, window=2)], registry
        )
        assert (run.steps[0].method, column(run.data, "out", "day")) == (
            expected_method,
            [None, *expected_values],
        )


@pytest.mark.parametrize(
    ("function", "reason"),
    [
        (scaled_by_constant, "FACTOR"),
        (scaled_by_module, "config.SCALE"),
        (scaled_by_class, "Settings.SCALE"),
        (scaled_by_lookup, "config"),
        (scaled_by_import, "config"),
        (scaled_by_environment, "os.environ"),
        (lambda frame: frame, "no name"),
        (partial(highest, factor=2), "no name"),
        (on_arrays(make_closure(np.ones(2000))), "weights"),
    ],
)
def test_rejects_function_with_implicit_dependencies_or_no_name(function, reason):
    with pytest.raises(TypeError, match=reason):
        UserFunction(function, 1)


def test_accepts_function_using_library_constants():
    assert (
        UserFunction(scaled_by_mathematics, 1).definition["name"]
        == f"{__name__}.scaled_by_mathematics"
    )


def test_same_function_name_in_different_modules_does_not_share_cache(table, registry):
    df = table(
        "g string, day date, x int", [("a", date(2020, 1, n), n + 1) for n in (1, 2)]
    )
    for name, body, expected in (
        ("ours", "frame[0] + frame[1]", 5.0),
        ("theirs", "F.array_max(frame)", 3.0),
    ):
        score = UserFunction(
            make_module(name, f"def score(frame): return {body}").score, 1
        )
        run = run_features(
            df, [FrameFunction("out", "g", "day", "x", score, window=2)], registry
        )
        assert (run.steps[0].method, column(run.data, "out", "day")) == (
            "calculated",
            [None, expected],
        )


def test_class_definition_depends_on_module_and_namespace_preserves_function_identifier():
    source = "class Mine(GroupAverage): pass\ndef score(frame): return frame[0]"
    mod_a = make_module("ours", source)
    mod_b = make_module("theirs", source)
    assert mod_a.Mine("g", "x").definition != mod_b.Mine("g", "x").definition
    assert identifier_of(UserFunction(mod_a.score, 1)) == identifier_of(
        UserFunction(mod_b.score, 1, namespace="ours")
    )


def test_identifier_rejects_unwrapped_function():
    with pytest.raises(TypeError, match="wrap it in a UserFunction"):
        identifier_of(highest)
    with pytest.raises(TypeError, match="wrap it in a UserFunction"):
        SeriesFunction("out", "g", "day", "x", np.cumsum).identifier(
            dict.fromkeys(("g", "day", "x"), "")
        )


@pytest.mark.parametrize(
    "value",
    [
        object(),
        {1: "a"},
        {"$date": "2020-01-01"},
        {1},
        pd.Series([1]),
        np.array([None]),
    ],
)
def test_rejects_parameter_without_lossless_serialization(value):
    with pytest.raises(TypeError, match="cannot be identified exactly"):
        UserFunction(highest, 1, {"factor": value})


def test_serialization_distinguishes_types_and_shapes():
    values = [
        1,
        1.0,
        True,
        "1",
        np.float32(1),
        [1],
        np.ones(1),
        np.ones((1, 1)),
        date(2020, 1, 1),
        "2020-01-01",
    ]
    assert len({json.dumps(to_json_value(value)) for value in values}) == len(values)


def test_custom_feature_identifier_uses_full_array_contents():
    @dataclass(frozen=True)
    class Weighted(GroupAverage):
        weights: np.ndarray

    features = [
        Weighted("g", "x", np.arange(2000) == index) for index in (1000, 1001, 1000)
    ]
    original_id, changed_id, repeated_id = (
        feature.identifier({"g": "", "x": ""}) for feature in features
    )
    assert original_id == repeated_id != changed_id


def test_identifier_is_stable_across_processes():
    function_expr = (
        "UserFunction(on_arrays(weighted), 3, {'weights': np.arange(2000.0)})"
    )
    command = [
        sys.executable,
        "-c",
        f"from {__name__} import *; print(identifier_of({function_expr}))",
    ]
    stdout = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert stdout.strip() == identifier_of(
        UserFunction(on_arrays(weighted), 3, {"weights": np.arange(2000.0)})
    )
