"""Link the tool calls of conversations to their results, in an order that can be replayed.

Calls and results meet in a join on their identifier.  A call may use another
call's result; such calls are put after the ones they use.  Arguments are checked
against the tool's schema, and each linked call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {
    "string": str, "boolean": bool, "object": dict, "array": list, "null": type(None), "number": (int, float), "integer": int,
}


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spaces and whole numbers without a fraction, so equal values have equal text."""

    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        if isinstance(x, float) and math.isfinite(x) and x == int(x) and abs(x) < 2**53:
            return int(x)
        return x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where a value departs from a JSON schema (type, enum, required, properties, additionalProperties, items)."""
    kind = schema.get("type")
    if kind is not None:
        right = isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))
        if not right and not (kind == "integer" and isinstance(value, float) and value.is_integer()):
            return [f"{at}: not of type {kind}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                errors += schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            errors += schema_errors(v, schema["items"], f"{at}[{i}]")
    return errors


def used_calls(value: object) -> set[str]:
    """Identifiers of the calls whose results the arguments use, written ``{"$result": id}``."""
    if isinstance(value, dict):
        own = {value["$result"]} if isinstance(value.get("$result"), str) else set()
        return own.union(*map(used_calls, value.values()))
    return set().union(*map(used_calls, value)) if isinstance(value, list) else set()


def topological_order(names: list[str], uses: list[set[str]]) -> list[int]:
    """Places of calls so that each comes after those it uses; otherwise as given.  Circles keep their order, last."""
    copies, users = Counter(names), defaultdict(list)
    waits = [sum(copies[u] for u in used) - (name in used) for name, used in zip(names, uses)]
    for i, used in enumerate(uses):
        for name in used:
            users[name].append(i)
    out, ready = [], [i for i, n in enumerate(waits) if not n]
    while ready:
        out += ready
        freed = []
        for done in ready:
            for i in users[names[done]]:
                waits[i] -= i != done
                if i != done and not waits[i]:
                    freed.append(i)
        ready = sorted(freed)
    return out + [i for i, n in enumerate(waits) if n]


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, with its result and its place in the order of replay.

    ``calls`` has ``conv_id``, ``turn`` and ``calls``, the array of a turn's calls
    (``id``, ``name``, ``arguments`` as JSON text).  ``results`` has ``conv_id``,
    ``turn``, ``call_id`` and ``content``.  ``schemas`` holds a JSON schema for each
    tool.  Other columns are ignored.

    Returned are ``conv_id``, ``turn``, ``position`` (from 0, within the turn),
    ``call_id``, ``name``, ``status``, ``errors``, ``result_turn``, ``result`` and
    ``record``, the canonical JSON of call and result.  ``status`` is

    * ``linked``: the call has a result in a later turn;
    * ``open``: it has none;
    * ``repeated``: an earlier call of the conversation has the identifier, and so the result;
    * ``unnamed``: its identifier is null.

    Turns are ordered already, so only the calls within a turn are sorted.  Of
    several results of a call, the first counts.  A result without a call links to
    nothing.  ``errors`` lists invalid JSON, unknown tools and departures from the
    schema.  Null or empty arrays of calls give no rows.
    """

    def check(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for r in batch.slice(at, 1000).to_pylist():
                    values, errors = [], []
                    for call in r["calls"] or []:
                        call = call or {"id": None, "name": None, "arguments": None}
                        try:
                            value = json.loads(call["arguments"] or "{}")
                            canonical_json(value).encode()  # half of a surrogate pair is no text
                            wrong = schema_errors(value, schemas[call["name"]]) if call["name"] in schemas else ["unknown tool"]
                        except (ValueError, RecursionError):
                            value, wrong = None, ["arguments are not valid JSON"]
                        values.append((call["id"], call["name"], value))
                        errors.append(wrong)
                    order = topological_order([v[0] or "" for v in values], [used_calls(v[2]) for v in values])
                    for position, i in enumerate(order):
                        name, tool, value = values[i]
                        rows.append(
                            {
                                "conv_id": r["conv_id"], "turn": r["turn"], "position": position, "call_id": name, "name": tool,
                                "arguments": canonical_json(value), "errors": errors[i],
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, _CALL)

    rows = calls.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "calls")
    checked = rows.mapInArrow(
        check, "conv_id long, turn long, position int, call_id string, name string, arguments string, errors array<string>"
    )
    # The first call and the first later result of each identifier are found by partial aggregation: no group is gathered.
    key = ["conv_id", "call_id"]
    first = checked.where("call_id is not null").groupBy(key).agg(F.min(F.struct("turn", "position")).alias("first"))
    given = results.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("result_turn"), "call_id", "content")
    given = given.join(first, key).where(F.col("result_turn") > F.col("first.turn"))
    given = given.groupBy(key).agg(F.min(F.struct("result_turn", "content")).alias("given"))
    linked = checked.join(first.join(given, key, "left"), key, "left")
    own = F.col("first") == F.struct("turn", "position")
    status = (
        F.when(F.col("call_id").isNull(), "unnamed").when(~own, "repeated").when(F.col("given").isNull(), "open").otherwise("linked")
    )
    linked = linked.withColumn("status", status).withColumn("given", F.when(F.col("status") == "linked", F.col("given")))

    def write(batches):
        for batch in batches:
            texts = [
                canonical_json({"arguments": json.loads(a), "id": i, "name": n, "result": r})
                for a, i, n, r in zip(*(batch.column(c).to_pylist() for c in ("arguments", "call_id", "name", "result")))
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _KEPT), pa.array(texts, pa.string())], [*_KEPT, "record"]
            )

    return linked.select(
        "conv_id", "turn", "position", "call_id", "name", "status", "errors",
        F.col("given.result_turn").alias("result_turn"), F.col("given.content").alias("result"), "arguments",
    ).mapInArrow(
        write,
        "conv_id long, turn long, position int, call_id string, name string, status string, errors array<string>, "
        "result_turn long, result string, record string",
    )


_KEPT = ["conv_id", "turn", "position", "call_id", "name", "status", "errors", "result_turn", "result"]
_CALL = pa.schema(
    [
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("position", pa.int32()), ("call_id", pa.string()), ("name", pa.string()),
        ("arguments", pa.string()), ("errors", pa.list_(pa.string())),
    ]
)
