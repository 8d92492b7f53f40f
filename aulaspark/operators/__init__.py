"""Relational building blocks: global numbering, paging, nesting and ordered change merges."""
