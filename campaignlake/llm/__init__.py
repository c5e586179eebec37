"""Operators for preparing training text: cleaning, matching, mixing, encoding.

Nothing outside this package imports it. Each module holds one operator with a
general interface; ``jobs`` applies them to a folder of tables.
"""
