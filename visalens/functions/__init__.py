"""Column-expression builders: employer keys, roles, tag masks."""
