"""Tests for patronlens."""
