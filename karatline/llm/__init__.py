"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, mixing and encoding.

The operators take a DataFrame with a bigint `doc_id` and a string `text` (or `vec_id` and
`embedding`). Unless documented otherwise, they follow these conventions:

- Each input row produces one output row, including duplicate rows and IDs. Empty input produces empty output.
- Null text is treated as an empty string, and text is never truncated.
- Extra columns pass through unchanged, unless overwritten by an output column of the same name.
"""
