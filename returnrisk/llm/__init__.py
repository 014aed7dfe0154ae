"""Prepare text for training language models: extract, filter, deduplicate and tokenize it.

Every operator takes a DataFrame and returns one output row per input row, duplicates included,
with result columns added. Other columns pass through, except that a result column overwrites an
input column of the same name. Empty input gives empty output, and texts are never truncated.
"""
