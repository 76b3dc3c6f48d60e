"""Per-document JSON helpers that need the document's own text.

Spark's VARIANT keeps a number's value, not its spelling (``110.0`` comes back
as ``110``), and it merges repeated keys while parsing. Two jobs need what the
text says, so they walk each document with Python's ``json`` module inside
Arrow-batched UDFs. Only documents Spark already judged valid reach them, and
Python's parser accepts all of these.

The factories return self-contained functions, so executors need nothing from
this package to run them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

LEAF_SCHEMA = "array<struct<path:string,type:string,value:string>>"


def _make_leaf_walker():
    import json

    int_min, int_max = -(2**63), 2**63 - 1

    class Num(str):
        pass

    class Int(Num):
        pass

    def utf8(s):
        # Lone surrogates from escapes such as "\ud800" cannot travel as UTF-8.
        try:
            s.encode("utf-8")
            return s
        except UnicodeEncodeError:
            return s.encode("utf-8", "replace").decode("utf-8")

    def quote(key):
        key = utf8(key)
        if any(c in key for c in ".[]`"):
            return "`" + key.replace("`", "``") + "`"
        return key

    def leaves(text):
        doc = json.loads(
            text,
            parse_int=Int,
            parse_float=Num,
            object_pairs_hook=lambda pairs: dict(pairs),
            strict=False,
        )
        out = []
        stack = [(None, doc)]  # None: the root, which is not the same place as the key ""
        while stack:
            at, v = stack.pop()
            path = at or ""
            if isinstance(v, dict):
                if not v:
                    out.append((path, "STRUCT", "{}"))
                for k in reversed(list(v)):
                    stack.append((quote(k) if at is None else path + "." + quote(k), v[k]))
            elif isinstance(v, list):
                if not v:
                    out.append((path, "ARRAY", "[]"))
                for i in range(len(v) - 1, -1, -1):
                    stack.append((f"{path}[{i}]", v[i]))
            elif v is None:
                out.append((path, "VOID", None))
            elif isinstance(v, bool):
                out.append((path, "BOOLEAN", "true" if v else "false"))
            elif isinstance(v, Int):
                out.append((path, "BIGINT" if int_min <= int(v) <= int_max else "DOUBLE", str(v)))
            elif isinstance(v, Num):
                out.append((path, "DOUBLE", str(v)))
            else:
                out.append((path, "STRING", utf8(v)))
        return [{"path": p, "type": t, "value": x} for p, t, x in out]

    return leaves


def _make_repeat_counter():
    import json

    def count(text):
        repeated = [0]

        def hook(pairs):
            seen = {}
            for k, _ in pairs:
                seen[k] = seen.get(k, 0) + 1
            repeated[0] += sum(1 for n in seen.values() if n > 1)
            return None

        json.loads(text, object_pairs_hook=hook, strict=False)
        return repeated[0]

    return count


def concrete_leaves(text: Column) -> Column:
    """``array<struct<path, type, value>>``: every leaf with its concrete path and its text as written.

    Types are BIGINT, DOUBLE, BOOLEAN, STRING, VOID (value NULL), ARRAY and
    STRUCT (empty containers, values ``[]`` and ``{}``). Apply to valid
    documents only.
    """
    walk = _make_leaf_walker()

    @pandas_udf(LEAF_SCHEMA)
    def _leaves(texts):
        import pandas as pd

        return pd.Series([None if t is None else walk(t) for t in texts])

    return _leaves(text)


def repeated_key_count(text: Column) -> Column:
    """How many distinct keys appear more than once in their object, summed over all objects.

    Keys compare exactly as decoded from their JSON escapes. Apply to valid
    documents only.
    """
    count = _make_repeat_counter()

    @pandas_udf("int")
    def _count(texts):
        import pandas as pd

        return pd.Series([None if t is None else count(t) for t in texts], dtype="Int32")

    return _count(text)

