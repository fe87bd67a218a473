"""Column-level functions that take and return SQL expression strings.

Strings are used instead of `Column` objects because every `Column` operator makes a JVM call. Across the
142 claim columns that adds seconds per query plan, whereas a string is parsed in a single call.
"""
