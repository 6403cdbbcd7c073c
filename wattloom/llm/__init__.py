"""Text preprocessing for LLM training: filtering, deduplication, counting and packing.

All operators follow these conventions, and each documents its own additional edge cases:

- Null text is treated as an empty string, and long texts are read without truncation.
- Invalid UTF-8 bytes are treated as the replacement character U+FFFD.
- An empty input table produces an empty result.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Intermediate tables are written to the shared checkpoint directory, so they survive executor loss.
"""
