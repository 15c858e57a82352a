"""Traversal of hierarchies stored as parent-child adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_ancestor_paths(
    nodes_df: DataFrame, node_col: str, parent_col: str, levels: int
) -> DataFrame:
    """Add a ``path`` column listing each node followed by its ancestors up to the root.

    ``levels`` is the maximum tree depth. A deeper tree or a cycle fails the query, since a truncated
    path would silently produce incorrect totals.
    """
    edges_df = nodes_df.selectExpr(f"{node_col} AS _next", f"{parent_col} AS _beyond")
    paths_df = nodes_df.selectExpr(
        "*", f"array({node_col}) AS path", f"{parent_col} AS _next"
    )
    for _ in range(levels - 1):
        paths_df = paths_df.join(edges_df, "_next", "left").selectExpr(
            *nodes_df.columns,
            "if(_next IS NULL, path, array_append(path, _next)) AS path",
            "_beyond AS _next",
        )
    validated_path = expr(
        f"if(_next IS NULL, path, raise_error('the tree is deeper than {levels} levels'))"
    )
    return paths_df.withColumn("path", validated_path).drop("_next")
