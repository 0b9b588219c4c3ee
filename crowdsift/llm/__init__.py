"""Text preprocessing for language model training, from raw pages to packed token sequences.

All operators handle edge cases consistently. Null text is treated as empty, and a null ``doc_id``
sorts last. Duplicate rows each produce a result. Empty input produces empty output with the usual
schema. Extra columns pass through, but an output column overwrites an input column of the same name.
"""
