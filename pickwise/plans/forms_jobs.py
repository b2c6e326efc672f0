"""Jobs over the browser field-event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators import forms as fm
from pickwise.sources.tables import read_table


def progressive_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The selections each page saves, with the form state after each pick."""
    return fm.progressive_snapshots(read_table(spark, base, "field_events"))


def debounce_keystrokes(spark: SparkSession, base: str, gap_ms: int = 200) -> DataFrame:
    """The lookups pages send: the last keystroke of each burst plus clicks and focus."""
    return fm.debounce_keystrokes(read_table(spark, base, "field_events"), gap_ms)
