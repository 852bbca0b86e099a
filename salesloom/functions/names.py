"""Quote and escape column names for use in SQL expressions.

Expressions that are repeated for every column of a table are written as SQL strings, because each
`Column` call is a separate JVM round trip and hundreds of them slow a job noticeably.
"""


def quoted(name: str) -> str:
    """Return a column name as an escaped, backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_string_literal(name: str) -> str:
    """Return a name as an escaped SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
