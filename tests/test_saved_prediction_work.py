"""Prediction from saved models avoids materializing unused rows and derives directory names cheaply."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col
from muster.sources.csv_files import prediction_set_folder
from muster.workspace import create_small_dataframe


def test_only_unsafe_directory_names_are_sanitized(spark):
    safe_names = ["a", "A-z_09", "x" * 100]
    unsafe_names = [
        "",
        "x" * 101,
        "a\n",
        "a b",
        "é",
        "a.b",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    names_df = create_small_dataframe(
        spark, [(name,) for name in (*safe_names, *unsafe_names, None)], "name string"
    )
    expected = {name: name for name in (*safe_names, None)}
    for name in unsafe_names:
        expected[name] = (
            f"{re.sub('[^A-Za-z0-9_-]', '_', name)[:100]}.{hashlib.md5(name.encode()).hexdigest()}"
        )
    assert (
        dict(names_df.select("name", prediction_set_folder(col("name"))).collect())
        == expected
    )
