"""Relational building blocks: counting, top-n per group, shares, latest copies, joins."""
