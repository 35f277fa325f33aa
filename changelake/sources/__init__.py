"""Readers for the lake's tables and raw inputs, always with declared schemas."""
