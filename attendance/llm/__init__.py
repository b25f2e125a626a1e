"""Preparing text for language-model training: near-duplicate search, line
clean-up, source mixing, scoring, token counts, packing and filters."""
