"""Tokenising link lines into vertex ids.

A link line holds a source id, a run of whitespace and a destination id, optionally followed by
more whitespace and trailing tokens. Only the first two tokens matter, so the line is split at
most twice and the remainder is left unsplit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates tokens: space, tab, CR, LF, vertical tab, form feed.
WHITESPACE = "[ \\t\\r\\n\\x0B\\f]"
WHITESPACE_RUN = WHITESPACE + "+"

# A 64-bit id token: an optional sign and one or more ASCII digits (leading zeros allowed).
INTEGER_TOKEN = "^[+-]?[0-9]+$"

# The same two patterns in the syntax DuckDB's regular expressions accept.
WHITESPACE_SQL = r"[ \t\r\n\v\f]"
WHITESPACE_RUN_SQL = WHITESPACE_SQL + "+"
INTEGER_TOKEN_SQL = r"[+-]?[0-9]+"


def line_tokens(value: Column | str) -> Column:
    """The line split into at most three parts: token 1, token 2 and the unsplit rest.

    A line that starts with whitespace gets an empty first token; trailing whitespace adds an
    empty last part, never a missing one.
    """
    return F.split(F.col(value) if isinstance(value, str) else value, WHITESPACE_RUN, 3)


def token(tokens: Column, position: int) -> Column:
    """Token at 0-based position, or null when the line has fewer tokens."""
    return F.get(tokens, position)


def long_id(tok: Column) -> Column:
    """The token as a 64-bit id, or null unless it is a signed decimal integer in range.

    A cast alone is too lenient: it accepts '12.0'-like forms in some modes and strips control
    characters, so the token must first match the integer pattern exactly.
    """
    return F.when(tok.rlike(INTEGER_TOKEN), tok.try_cast("bigint"))


def long_edge_columns(value: Column | str) -> tuple[Column, Column, Column]:
    """(src, dst, valid) for a line read with 64-bit ids."""
    tokens = line_tokens(value)
    src = long_id(token(tokens, 0))
    dst = long_id(token(tokens, 1))
    valid = F.coalesce(src.isNotNull() & dst.isNotNull(), F.lit(False))
    return src, dst, valid


def string_edge_columns(value: Column | str) -> tuple[Column, Column, Column]:
    """(src, dst, valid) for a line read with string ids taken verbatim.

    The empty string is a valid source (a line starting with whitespace); a line is valid only
    when its second token exists and is non-empty.
    """
    tokens = line_tokens(value)
    src = token(tokens, 0)
    dst = token(tokens, 1)
    valid = F.coalesce(dst.isNotNull() & (F.length(dst) > 0), F.lit(False))
    return src, dst, valid


def parsed_long_edges_sql(table: str, columns: str = "line_id") -> str:
    """DuckDB SQL for the valid 64-bit edges of a line table, with the given passthrough columns."""
    return f"""
SELECT {columns}, try_cast(t[1] AS BIGINT) AS src, try_cast(t[2] AS BIGINT) AS dst
FROM (SELECT *, regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}') AS t FROM {table}) tok
WHERE coalesce(regexp_full_match(t[1], '{INTEGER_TOKEN_SQL}')
               AND regexp_full_match(t[2], '{INTEGER_TOKEN_SQL}')
               AND try_cast(t[1] AS BIGINT) IS NOT NULL
               AND try_cast(t[2] AS BIGINT) IS NOT NULL, false)"""


def long_validity_sql(table: str) -> str:
    """DuckDB SQL adding a boolean `valid` column (64-bit edge rule) to every row of a line table."""
    return f"""
SELECT *, coalesce(regexp_full_match(t[1], '{INTEGER_TOKEN_SQL}')
                   AND regexp_full_match(t[2], '{INTEGER_TOKEN_SQL}')
                   AND try_cast(t[1] AS BIGINT) IS NOT NULL
                   AND try_cast(t[2] AS BIGINT) IS NOT NULL, false) AS valid
FROM (SELECT *, regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}') AS t FROM {table}) tok"""


def parsed_string_edges_sql(table: str, columns: str = "line_id") -> str:
    """DuckDB SQL for the valid string-id edges of a line table."""
    return f"""
SELECT {columns}, t[1] AS src, t[2] AS dst
FROM (SELECT *, regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}') AS t FROM {table}) tok
WHERE t[2] IS NOT NULL AND t[2] <> ''"""


# Why a line is not a 64-bit edge, checked in this order.
LONG_REJECT_REASONS = ("null", "blank", "empty_token", "one_token", "not_integer", "out_of_range")


def long_reject_reason(value: Column | str) -> Column:
    """The first reason in `LONG_REJECT_REASONS` that a line fails, or null for a valid line.

    blank: only whitespace. empty_token: leading whitespace gives an empty first token.
    one_token: no second token, or only trailing whitespace after the first. not_integer: a
    token is not a signed decimal integer. out_of_range: an integer token outside 64 bits.
    """
    v = F.col(value) if isinstance(value, str) else value
    tokens = line_tokens(v)
    first, second = token(tokens, 0), token(tokens, 1)
    integers = first.rlike(INTEGER_TOKEN) & second.rlike(INTEGER_TOKEN)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v.rlike(f"^{WHITESPACE}*$"), F.lit("blank"))
        .when(first == F.lit(""), F.lit("empty_token"))
        .when(second.isNull() | (second == F.lit("")), F.lit("one_token"))
        .when(~integers, F.lit("not_integer"))
        .when(first.try_cast("bigint").isNull() | second.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def long_reject_reason_sql(table: str) -> str:
    """DuckDB SQL adding `reason` (as `long_reject_reason`) to every row of a line table."""
    return f"""
SELECT *, CASE
  WHEN value IS NULL THEN 'null'
  WHEN regexp_full_match(value, '{WHITESPACE_SQL}*') THEN 'blank'
  WHEN t[1] = '' THEN 'empty_token'
  WHEN len(t) < 2 OR t[2] = '' THEN 'one_token'
  WHEN NOT (regexp_full_match(t[1], '{INTEGER_TOKEN_SQL}') AND regexp_full_match(t[2], '{INTEGER_TOKEN_SQL}')) THEN 'not_integer'
  WHEN try_cast(t[1] AS BIGINT) IS NULL OR try_cast(t[2] AS BIGINT) IS NULL THEN 'out_of_range'
END AS reason
FROM (SELECT *, regexp_split_to_array(value, '{WHITESPACE_RUN_SQL}') AS t FROM {table}) tok"""
