"""Render Python values as SQL literals."""


def sql_text(text: str) -> str:
    """Return a string literal, escaping quotes, backslashes and Spark's ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
