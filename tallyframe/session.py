"""Spark session helpers for the worker import path and temporary config overrides."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's tallyframe location to the Python workers' ``PYTHONPATH``.

    This supports running from an uninstalled checkout, provided the workers can access the path.
    On a cluster, install the package or use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config ``overrides``, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
