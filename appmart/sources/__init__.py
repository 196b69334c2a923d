"""Inputs and outputs: the raw tables, JSON files, review batch lines and stored tables."""
