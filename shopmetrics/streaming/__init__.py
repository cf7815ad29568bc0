"""Streaming: KPI tables kept current from append-only source streams."""

from shopmetrics.streaming.engine import ALL_OUTPUTS, KpiStream

__all__ = ["ALL_OUTPUTS", "KpiStream"]
