"""Tests for lanegauge."""
