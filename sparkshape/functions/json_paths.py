"""Paths, types and schemas of the JSON documents in any string column.

Each document is walked in the task that reads it, and what it holds is counted
there: a task hands on one row for each distinct path and type of an Arrow batch,
never the documents. The shuffles after it therefore grow with the variety of the
documents, not with their number.

Within this module a path starts at ``$``, each object key adds ``.key`` and each
array level ``[]``. Keys that hold a dot, a bracket or a backtick stand in backticks.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkshape.functions.json import document_text, parse_document, storable_ddl
from sparkshape.session import allow_repeated_json_keys, keep_case_distinct_fields, send_package

SCALARS = {"BIGINT", "DOUBLE", "BOOLEAN", "STRING"}
# Kinds of the other nodes. An empty array or object has a kind of its own, as it tells less.
NULL, EMPTY_ARRAY, ARRAY, EMPTY_OBJECT, OBJECT = "VOID", "EMPTY_ARRAY", "ARRAY", "STRUCT<>", "OBJECT"

Node = tuple[str | None, str | None]

_INT64 = range(-(2**63), 2**63)
_AWKWARD = re.compile(r"[.\[\]`]")
_STEP = re.compile(r"\[\]|\.(?:`(?:[^`]|``)*`|[^.\[`]*)")
_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)


def _key(key: str) -> str:
    key = key.encode("utf-8", "replace").decode("utf-8")
    return "`" + key.replace("`", "``") + "`" if _AWKWARD.search(key) else key


def document_nodes(text: str) -> set[Node]:
    """The distinct ``(path, kind)`` of all values in a document, containers included."""
    nodes = set()
    stack = [("$", json.loads(text, parse_int=_integer, strict=False))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            kind = OBJECT if value else EMPTY_OBJECT
            stack.extend((f"{path}.{_key(k)}", v) for k, v in value.items())
        elif isinstance(value, list):
            kind = ARRAY if value else EMPTY_ARRAY
            stack.extend((path + "[]", v) for v in value)
        elif value is None:
            kind = NULL
        elif isinstance(value, str):
            kind = "STRING"
        elif isinstance(value, bool):
            kind = "BOOLEAN"
        else:
            kind = "BIGINT" if isinstance(value, int) and value in _INT64 else "DOUBLE"
        nodes.add((path, kind))
    return nodes


def shown(path: str) -> str:
    """The path as results write it: without the root sign, so the root is the empty path."""
    return path.removeprefix("$").removeprefix(".")


def count_in_documents(
    df: DataFrame, column: str, by: Sequence[str], items: Callable[[set[Node]], Iterable[Node]]
) -> DataFrame:
    """``by..., path, type, n_docs``: how many rows have each item that ``items`` makes of a document's nodes.

    Texts that are no JSON document count as documents without nodes.
    """
    import pyarrow as pa

    spark = df.sparkSession
    allow_repeated_json_keys(spark)
    send_package(spark)
    text = F.when(parse_document(column).isNotNull(), document_text(column))
    rows = df.select(*by, text.alias("_text"))

    def fold(batches):
        for batch in batches:
            *keys, texts = (c.to_pylist() for c in batch.columns)
            counts = Counter()
            for i, t in enumerate(texts):
                key = tuple(k[i] for k in keys)
                counts.update(key + item for item in set(items(set() if t is None else document_nodes(t))))
            types = [*batch.schema.types[:-1], pa.string(), pa.string()]
            columns = [pa.array([row[i] for row in counts], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], out.names)

    out = rows.drop("_text").schema.add("path", "string").add("type", "string").add("_n", "long")
    counted = rows.mapInArrow(fold, out)
    return counted.groupBy(*by, "path", "type").agg(F.sum("_n").alias("n_docs"))


def leaf_types(nodes: set[Node]) -> set[Node]:
    """The leaves of a document with their types; an empty array gives its path with ``[]`` and STRING."""
    return {
        (shown(path) + "[]", "STRING") if kind == EMPTY_ARRAY else (shown(path), kind)
        for path, kind in nodes
        if kind not in (ARRAY, OBJECT)
    }


def known_leaves(nodes: set[Node]) -> set[Node]:
    """The leaves of a document with their types; nulls and empty arrays have None as their type."""
    return {
        (shown(path) + "[]", None) if kind == EMPTY_ARRAY else (shown(path), None if kind == NULL else kind)
        for path, kind in nodes
        if kind not in (ARRAY, OBJECT)
    }


def json_path_types(df: DataFrame, column: str, by: Sequence[str] = (), known_only: bool = False) -> DataFrame:
    """``by..., path, type, n_docs`` of every leaf path in the documents of ``column``.

    Nulls have the type VOID, and an empty array gives its path with ``[]`` and STRING.
    With ``known_only`` both have the type NULL, so that they can't pass for a real type.
    """
    return count_in_documents(df, column, by, known_leaves if known_only else leaf_types)


def merged_type(types: Column) -> Column:
    """One type for an array of leaf types: BIGINT with DOUBLE is DOUBLE, any other mix STRING.

    VOID yields to every type; without any other type the result is STRING.
    """
    known = F.array_sort(F.array_remove(F.array_distinct(types), NULL))
    return (
        F.when(F.size(known) == 1, F.try_element_at(known, F.lit(1)))
        .when(F.array_join(known, ",") == "BIGINT,DOUBLE", F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )


def merge_path_types(*tables: DataFrame) -> DataFrame:
    """``path, type``: the path types of several tables or batches as one, whatever their order."""
    rows = tables[0].select("path", "type")
    for table in tables[1:]:
        rows = rows.unionByName(table.select("path", "type"))
    return rows.groupBy("path").agg(merged_type(F.collect_set("type")).alias("type"))


def _field(step: str, ddl: str) -> str:
    name = step[1:]
    return f"{name if _PLAIN_NAME.fullmatch(name) or name.startswith('`') else f'`{name}`'}: {ddl}"


def schema_of_nodes(nodes: Iterable[Node]) -> str:
    """The Spark DDL type that covers all the nodes.

    Nulls and empty arrays yield to any other type, BIGINT with DOUBLE is DOUBLE,
    objects merge field by field, arrays element by element, and any other mix is
    STRING. Each type follows from the set of kinds at its path, so no order matters.
    """
    kinds, parts = defaultdict(set), defaultdict(dict)
    for path, kind in nodes:
        kinds[path].add(kind)
    ddl = "STRING"
    for path in sorted(kinds, key=len, reverse=True):  # a path is longer than the one that holds it
        known = kinds[path] - {NULL, EMPTY_ARRAY}
        if not known:
            ddl = "ARRAY<STRING>" if EMPTY_ARRAY in kinds[path] else "STRING"
        elif known <= {OBJECT, EMPTY_OBJECT}:
            ddl = "STRUCT<" + ", ".join(_field(s, t) for s, t in sorted(parts[path].items())) + ">"
        elif known == {ARRAY}:
            ddl = f"ARRAY<{parts[path]['[]']}>"
        elif known <= {"BIGINT", "DOUBLE"}:
            ddl = max(known)
        else:
            ddl = known.pop() if len(known) == 1 else "STRING"
        steps = list(_STEP.finditer(path))
        if steps:
            parts[path[: steps[-1].start()]][steps[-1].group()] = ddl
    return ddl


def document_summary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., path, type, n_docs``: all values of the documents by place and kind, containers included.

    Summaries can be stored and merged later, so that each document is read once. A group
    without any document has one row with NULL as its path.
    """
    return count_in_documents(df, column, by, lambda nodes: nodes or {(None, None)})


def merge_summaries(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_docs, nodes``: summaries of any number of batches as one, for each group."""
    return summary.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("path") == "$", F.col("n_docs"))), F.lit(0)).alias("n_docs"),
        F.collect_set(F.when(F.col("path").isNotNull(), F.struct("path", "type"))).alias("nodes"),
    )


def schema_ddl(nodes: Column | str) -> Column:
    """The Spark DDL type that covers merged nodes."""
    return F.udf(lambda nodes: schema_of_nodes(nodes), "string")(nodes)


def json_schema_agg(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_docs, schema``: for each group, one Spark DDL type that covers all its documents.

    ``n_docs`` counts the documents; a group without any has the schema STRING.
    """
    return merge_summaries(document_summary(df, column, by), by).select(*by, "n_docs", schema_ddl("nodes").alias("schema"))


def type_of_kinds(kinds: Iterable[str]) -> str | None:
    """The type at a place where values of these kinds were seen; None if they don't tell one.

    Containers are OBJECT and ARRAY here; their contents have places of their own.
    """
    known = set(kinds) - {NULL, EMPTY_ARRAY}
    if not known:
        return None
    if known <= {OBJECT, EMPTY_OBJECT}:
        return OBJECT
    if known <= {"BIGINT", "DOUBLE"}:
        return max(known)
    return known.pop() if len(known) == 1 else "STRING"


def parent_path(path: str) -> str | None:
    """The place that holds a place; None for the root."""
    steps = list(_STEP.finditer(path))
    return path[: steps[-1].start()] if steps else None


def losing_places(nodes: Iterable[Node]) -> list[str]:
    """Places where an empty array is lost, because other documents gave them a type that can't hold it."""
    kinds = defaultdict(set)
    for path, kind in nodes:
        kinds[path].add(kind)
    lost, typed = [], {None}  # typed: the containers that stay containers; texts hold anything
    for path in sorted(kinds, key=len):
        if parent_path(path) in typed:
            found = type_of_kinds(kinds[path])
            if found in (OBJECT, ARRAY):
                typed.add(path)
            if EMPTY_ARRAY in kinds[path] and found not in (None, ARRAY, "STRING"):
                lost.append(path)
    return lost


def field_schemas(nodes: Iterable[Node]) -> dict[str, str]:
    """The Spark DDL type of each top-level field, for documents that are objects."""
    fields = defaultdict(set)
    for path, kind in nodes:
        steps = list(_STEP.finditer(path))
        if steps and steps[0].group() != "[]":
            name = steps[0].group()[1:]
            name = name[1:-1].replace("``", "`") if name.startswith("`") else name
            fields[name].add(("$" + path[steps[0].end() :], kind))
    return {name: schema_of_nodes(inside) for name, inside in fields.items()}


def parse_with(column: Column | str, schema: str) -> Column:
    """The documents of a column as values of a type that ``json_schema_agg`` gave."""
    ddl = storable_ddl(schema)
    if ddl.startswith(("STRUCT", "ARRAY")):
        return F.from_json(document_text(column), ddl)
    return F.try_variant_get(parse_document(column), "$", ddl)


def parse_json_column(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the texts of ``column`` parsed under the one schema that covers them all.

    The schema is inferred first, in a job of its own. Texts that are no document become NULL.
    """
    keep_case_distinct_fields(df.sparkSession)
    schema = json_schema_agg(df, column).first()["schema"]
    valid = parse_document(column).isNotNull()
    return df.withColumn(column, F.when(valid, parse_with(column, schema)))
