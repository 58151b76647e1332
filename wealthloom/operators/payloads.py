"""Parse the JSON ``payload`` column into a fixed-depth tree, leaf nodes or a structure summary.

Each function drops the raw JSON after parsing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    get_json_object,
    json_object_keys,
    struct,
    try_variant_get,
    when,
)

from wealthloom.functions.payloads import leaves, node_schema
from wealthloom.operators.json_reading import (
    JsonExtractor,
    elements,
    get_field,
    read_json,
)


def with_root(df: DataFrame, max_depth: int) -> DataFrame:
    """Add ``root``, the tree to ``levels`` levels below it; null if the payload has no tree."""
    extractor = JsonExtractor(
        lambda report: try_variant_get(report, "$.resultLine", node_schema(max_depth)),
        lambda report: get_field(report, "resultLine"),
    )
    return read_json(df, "payload", "root", extractor)


def with_leaves(df: DataFrame) -> DataFrame:
    """Add ``leaves``: ``(name, values, depth)`` of every node without children, at any depth."""

    def extract_in_python(report: object) -> list[dict]:
        leaf_nodes, level, depth = (
            [],
            elements(get_field(report, "resultLine"), "subLines"),
            1,
        )
        while level:
            nodes = [node for node in level if isinstance(node, dict)]
            leaf_nodes += [
                {**node, "depth": depth}
                for node in nodes
                if not elements(node, "subLines")
            ]
            level = [child for node in nodes for child in elements(node, "subLines")]
            depth += 1
        return leaf_nodes

    return read_json(df, "payload", "leaves", JsonExtractor(leaves, extract_in_python))


def with_shape(df: DataFrame) -> DataFrame:
    """Add ``shape``: the payload's top-level keys, root keys, headers and class count."""

    def extract_in_spark(report: Column) -> Column:
        root = try_variant_get(
            report, "$.resultLine", "struct<subLines: array<boolean>>"
        )
        root_keys = json_object_keys(get_json_object("payload", "$.resultLine"))
        return struct(
            array_distinct(json_object_keys("payload")).alias("payload_keys"),
            when(root.isNotNull(), array_distinct(root_keys)).alias("root_keys"),
            try_variant_get(report, "$.headers", "array<string>").alias("headers"),
            array_size(root.subLines).alias("class_count"),
        )

    def extract_in_python(report: object) -> dict:
        root = get_field(report, "resultLine")
        children = get_field(root, "subLines")
        return {
            "payload_keys": list(report) if isinstance(report, dict) else None,
            "root_keys": list(root) if isinstance(root, dict) else None,
            "headers": get_field(report, "headers"),
            "class_count": len(children) if isinstance(children, list) else None,
        }

    return read_json(
        df, "payload", "shape", JsonExtractor(extract_in_spark, extract_in_python)
    )
