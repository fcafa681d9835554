"""Turning link lines into edges.

Two readings of a line exist. With 64-bit ids ('long'), both tokens must be signed decimal
integers in range and '007' is vertex 7. With string ids, tokens are taken verbatim, '007' and
'7' are two vertices and the empty first token of a line that starts with whitespace is a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.functions.edges import line_tokens, long_id, token


def classify_edge_lines(lines: DataFrame, id_type: str = "long", value: str = "value") -> DataFrame:
    """Every line with src, dst and a boolean `valid` added; src and dst are null when invalid.

    The line is split once in its own projection and the ids are read from the tokens in the
    next one. Catalyst does not merge projections that would repeat a costly expression, so the
    regular-expression split runs once per line.
    """
    if id_type not in ("long", "string"):
        raise ValueError(f"id_type must be 'long' or 'string', not {id_type!r}")
    keep = list(lines.columns)
    tokens = lines.select(*keep, line_tokens(value).alias("_tokens"))
    pair = tokens.select(
        *keep,
        token(F.col("_tokens"), 0).alias("_first"),
        token(F.col("_tokens"), 1).alias("_second"),
    )
    first, second = F.col("_first"), F.col("_second")
    if id_type == "long":
        ids = pair.select(*keep, long_id(first).alias("_src"), long_id(second).alias("_dst"))
        valid = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    else:
        ids = pair.select(*keep, first.alias("_src"), second.alias("_dst"))
        valid = F.col("_dst").isNotNull() & (F.length(F.col("_dst")) > 0)
    valid = F.coalesce(valid, F.lit(False))
    return ids.select(
        *keep,
        F.when(valid, F.col("_src")).alias("src"),
        F.when(valid, F.col("_dst")).alias("dst"),
        valid.alias("valid"),
    )


def parse_edges(lines: DataFrame, id_type: str = "long", value: str = "value") -> DataFrame:
    """The valid lines as edges: the line's other columns, then src and dst.

    Repeated edges and self-loops stay as separate rows; invalid lines are left out (see
    `edge_line_rejects` for them). The valid lines are emitted by a generator rather than a
    filter, because a filter would be pushed below the tokenising projections and repeat them.
    """
    classified = classify_edge_lines(lines, id_type, value)
    others = [c for c in lines.columns if c != value]
    edge = F.when(F.col("valid"), F.array(F.struct(F.col("src"), F.col("dst"))))
    return classified.select(*others, F.inline(edge))


def edge_line_rejects(lines: DataFrame, id_type: str = "long", value: str = "value") -> DataFrame:
    """The lines that cannot be read as an edge, with their original columns unchanged."""
    return classify_edge_lines(lines, id_type, value).where(~F.col("valid")).drop(
        "src", "dst", "valid"
    )


def parse_edges_strict(lines: DataFrame, id_type: str = "long", value: str = "value") -> DataFrame:
    """Edges (src, dst) of a line set that must be entirely valid.

    Any invalid line stops the job with an error quoting it. The check is a filter, so it runs
    whatever columns a later step keeps.
    """
    classified = classify_edge_lines(lines, id_type, value)
    guard = F.when(F.col("valid"), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid edge line: "), F.to_json(F.struct(F.col(value)))))
    )
    return classified.where(guard).select("src", "dst")
