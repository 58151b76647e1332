"""Column functions for holdings reports: JSON trees of asset classes, sub-classes and instruments.

A payload is ``{"headers": [text], "resultLine": node}`` and a node is
``{"name": text, "values": [{"rawValue": number}], "subLines": [node]}``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wealthloom.functions.numbers import parse_number

_NODE_FIELDS = "name: string, values: array<struct<rawValue: string>>"
_PARTIAL_NODE_SCHEMA = f"struct<{_NODE_FIELDS}, subLines: array<variant>>"
_LEAVES_SCHEMA = f"array<struct<{_NODE_FIELDS}, depth: int>>"
_MIN_PARENT_CHARS = len('{"subLines":[]}')
_TYPICAL_DEPTH = 8


def node_schema(levels: int) -> str:
    """Return the DDL schema of a node with ``levels`` levels of nested children."""
    children_field = f", subLines: array<{node_schema(levels - 1)}>" if levels else ""
    return f"struct<{_NODE_FIELDS}{children_field}>"


def first_value(values: Column) -> Column:
    """Parse the first of a node's ``values``, returning null unless it is a finite number."""
    return parse_number(get(values, 0).rawValue)


def node_value(node: Column) -> Column:
    """Return a node's market value, which is the first of its values."""
    return first_value(node["values"])


def children(node: Column) -> Column:
    """Return the node's children, or an empty array if it has none."""
    return coalesce(node.subLines, array())


def child_values(node: Column) -> Column:
    """Return a ``(name, value)`` struct for each child of the node, in order."""
    return transform(
        children(node),
        lambda child: struct(
            child["name"].alias("name"), node_value(child).alias("value")
        ),
    )


def flatten_subtree(node: Column, levels: int, path: tuple[Column, ...] = ()) -> Column:
    """Flatten the node and up to ``levels`` levels of descendants into an array of structs.

    Each struct has ``node_path``, ``depth``, ``name``, ``values`` and ``line_values``. The node
    must be parsed one level deeper than ``levels``, because ``line_values`` holds the values of
    each element's direct children.
    """
    current_node = array(
        struct(
            concat_ws("/", *path).alias("node_path"),
            lit(len(path)).alias("depth"),
            node["name"].alias("name"),
            node["values"].alias("values"),
            children(node)["values"].alias("line_values"),
        )
    )
    if not levels:
        return current_node
    subtrees = transform(
        children(node),
        lambda child, index: flatten_subtree(child, levels - 1, (*path, index)),
    )
    return concat(current_node, flatten(subtrees))


def leaves(report: Column) -> Column:
    """Return ``(name, values, depth)`` for every leaf node of a variant report, at any depth.

    The traversal is breadth-first: each step parses one level and leaves deeper ones as variants.
    If nodes remain after ``_TYPICAL_DEPTH`` steps, their JSON length gives an upper bound on the
    remaining depth, and so on the number of extra steps.
    """

    def finish_traversal(walk: Column) -> Column:
        extra_levels = (length(to_json(walk.level)) / _MIN_PARENT_CHARS).cast("int") + 1
        depths = sequence(lit(_TYPICAL_DEPTH + 1), _TYPICAL_DEPTH + extra_levels)
        return aggregate(depths, walk, _descend).found

    roots = try_variant_get(
        report, "$.resultLine.subLines", f"array<{_PARTIAL_NODE_SCHEMA}>"
    )
    state = struct(
        coalesce(roots, array()).alias("level"),
        array().cast(_LEAVES_SCHEMA).alias("found"),
    )
    return aggregate(
        sequence(lit(1), lit(_TYPICAL_DEPTH)), state, _descend, finish_traversal
    )


def _descend(walk: Column, depth: Column) -> Column:
    new_leaves = transform(
        F.filter(walk.level, lambda node: size(children(node)) == 0),
        lambda node: struct(
            node["name"].alias("name"),
            node["values"].alias("values"),
            depth.alias("depth"),
        ),
    )
    next_level = transform(
        flatten(transform(walk.level, children)),
        lambda node: try_variant_get(node, "$", _PARTIAL_NODE_SCHEMA),
    )
    new_state = struct(
        next_level.alias("level"), concat(walk.found, new_leaves).alias("found")
    )
    return when(size(walk.level) > 0, new_state).otherwise(walk)
