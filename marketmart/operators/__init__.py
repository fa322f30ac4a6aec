"""Reusable DataFrame operators: windows, checks and key validation."""
