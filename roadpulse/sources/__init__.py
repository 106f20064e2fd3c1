"""Inputs and outputs at the edges: landed tables, the readings topic, the flow API."""
