"""Operators that clean, deduplicate, mix, shard and encode training text.

Each module holds one operator with a general interface, plus the job over a
folder of tables that applies it with production settings.
"""
