"""Readers that turn raw inputs into raw readings (text fields named as in the extract)."""
