"""Persist training settings in the model directory so that scoring uses the same values."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tripmetrics.sources import files

_SETTINGS_FILE = "_settings.json"


def save_settings(spark: SparkSession, model_path: str, **settings: Any) -> None:
    """Write the settings to the directory of a newly saved model."""
    files.create_text_atomically(
        spark, files.join(model_path, _SETTINGS_FILE), json.dumps(settings)
    )


def load_settings(spark: SparkSession, model_path: str) -> dict[str, Any]:
    """Load the settings of a saved model."""
    return json.loads(files.read_text(spark, files.join(model_path, _SETTINGS_FILE)))
