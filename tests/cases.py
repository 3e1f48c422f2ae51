"""Shared runner: a job over the warehouse tables against its DuckDB reference SQL."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


def folder_path(folder: str) -> str:
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} not available")
    return base


def check(spark, job, sql, folder):
    base = folder_path(folder)
    assert_same(job(spark, base), duck(base), sql)
