"""Decoding of delivered inputs: landed concept-service answers and raw landing-zone files."""
