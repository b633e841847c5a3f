"""Column expressions shared by the operators: hashes, tokenizers, stored-order numbering."""
