"""Pure-Python reference implementations of tool-call linking and JSON Schema validation."""

import json
import re
from functools import partial
from operator import ge, gt, le, lt

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_BOUND_OPERATORS = {
    "minimum": ge,
    "maximum": le,
    "exclusiveMinimum": gt,
    "exclusiveMaximum": lt,
}
_SIZE_KEYWORD_SUFFIXES = {str: "Length", list: "Items", dict: "Properties"}


def canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def reference_violations(value, schema, root_schema, path="$"):
    if isinstance(schema, bool):
        return set() if schema else {f"forbidden:{path}"}

    def count_matches(subschemas):
        return sum(
            not reference_violations(value, subschema, root_schema, path)
            for subschema in subschemas
        )

    def check_contains(subschema):
        count = sum(
            not reference_violations(item, subschema, root_schema) for item in value
        )
        return schema.get("minContains", 1) <= count <= schema.get("maxContains", count)

    json_type = _JSON_TYPES.get(type(value), "number")
    serialized = canonical(value)
    matching_types = (
        {json_type, "integer"}
        if json_type == "number" and value % 1 == 0
        else {json_type}
    )
    validators = {
        "type": lambda names: matching_types
        & set([names] if isinstance(names, str) else names),
        "enum": lambda choices: serialized in map(canonical, choices),
        "const": lambda expected: serialized == canonical(expected),
        "anyOf": count_matches,
        "oneOf": lambda subschemas: count_matches(subschemas) == 1,
        "not": lambda subschema: not count_matches([subschema]),
        "if": lambda condition: count_matches(
            [schema.get("then" if count_matches([condition]) else "else", True)]
        ),
        "contains": lambda subschema: json_type != "array" or check_contains(subschema),
        "pattern": lambda pattern: json_type != "string" or re.search(pattern, value),
        "multipleOf": lambda divisor: json_type != "number" or value % divisor == 0,
        "uniqueItems": lambda _: json_type != "array"
        or len(set(map(canonical, value))) == len(value),
    }
    if json_type == "number":
        validators |= {
            name: partial(compare, value) for name, compare in _BOUND_OPERATORS.items()
        }
    if suffix := _SIZE_KEYWORD_SUFFIXES.get(type(value)):
        validators |= {
            f"min{suffix}": len(value).__ge__,
            f"max{suffix}": len(value).__le__,
        }
    violations = {
        f"{name}:{path}"
        for name in validators.keys() & schema
        if not validators[name](schema[name])
    }

    nested_checks = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        nested_checks.append(
            (value, root_schema["$defs"][schema["$ref"].removeprefix("#/$defs/")], path)
        )
    if json_type == "object":
        required = list(schema.get("required", []))
        for key, child in value.items():
            required += schema.get("dependentRequired", {}).get(key, [])
            patterns, child_path = schema.get("patternProperties", {}), f"{path}.{key}"
            property_schemas = [
                subschema
                for name, subschema in schema.get("properties", {}).items()
                if name == key
            ]
            property_schemas += [
                subschema
                for pattern, subschema in patterns.items()
                if re.search(pattern, key)
            ]
            nested_checks += [
                (child, subschema, child_path)
                for subschema in property_schemas
                or [schema.get("additionalProperties", True)]
            ]
            nested_checks.append((key, schema.get("propertyNames", True), child_path))
            nested_checks.append(
                (value, schema.get("dependentSchemas", {}).get(key, True), path)
            )
        violations |= {f"required:{path}.{key}" for key in required if key not in value}
    if json_type == "array":
        prefix_schemas = dict(enumerate(schema.get("prefixItems", [])))
        item_schema = schema.get("items", True)
        nested_checks += [
            (item, prefix_schemas.get(i, item_schema), f"{path}[{i}]")
            for i, item in enumerate(value)
        ]
    return violations.union(
        *(
            reference_violations(child, subschema, root_schema, child_path)
            for child, subschema, child_path in nested_checks
        )
    )


def reference_format_chat(messages, schemas):
    """Yield ``(turn, sort_turn, step, json, problems)`` per message of a chat sorted by turn."""
    first_calls, first_result_turns = {}, {}
    for turn, role, _, tool_call_id, calls in messages:
        if role == "tool":
            first_result_turns.setdefault(tool_call_id, turn)
        for index, call in enumerate(calls or []):
            step = _topological_sort(calls)[0].index(index)
            first_calls.setdefault(call["id"], (turn, index, step, call["name"]))

    for turn, role, text, tool_call_id, calls in messages:
        body, problems, sort_key = {"role": role, "content": text}, [], (turn, 0)
        if role == "tool":
            call_turn, _, step, name = first_calls.get(
                tool_call_id, (turn, None, -1, None)
            )
            body, sort_key = body | {"tool_call_id": tool_call_id, "name": name}, (
                call_turn,
                step + 1,
            )
            problems = ["orphan_result"] * (tool_call_id not in first_calls)
            problems += ["duplicate_result"] * (
                first_result_turns[tool_call_id] != turn
            )
            problems += ["result_before_call"] * (turn < call_turn)
        order, blocked = _topological_sort(calls or [])
        for index in order:
            call = calls[index] | {"arguments": json.loads(calls[index]["arguments"])}
            is_first = first_calls[call["id"]][:2] == (turn, index)
            schema = schemas.get(call["name"], True)
            known_ids = {
                call_id
                for call_id, (call_turn, *_) in first_calls.items()
                if call_turn <= turn
            }
            error_flags = {
                "duplicate_id": not is_first,
                "unknown_tool": call["name"] not in schemas,
                "unknown_reference": _find_dependencies(call["arguments"]) - known_ids,
                "cycle": index in blocked,
                "no_result": call["id"] not in first_result_turns or not is_first,
            }
            violations = sorted(reference_violations(call["arguments"], schema, schema))
            problems += [
                f"{index}:{name}"
                for name in [*filter(error_flags.get, error_flags), *violations]
            ]
            body.setdefault("tool_calls", []).append(call)
        non_null_fields = {
            key: value for key, value in body.items() if value is not None
        }
        yield turn, *sort_key, canonical(non_null_fields), problems


def _topological_sort(calls):
    """Return all call indices in dependency order, and the subset blocked by a cycle."""
    resolved, pending = [], list(range(len(calls)))
    while True:
        pending_ids = {calls[index]["id"] for index in pending}
        ready = [
            index
            for index in pending
            if not _find_dependencies(json.loads(calls[index]["arguments"]))
            & pending_ids
        ]
        if not ready:
            return resolved + pending, pending
        resolved, pending = resolved + ready, [
            index for index in pending if index not in ready
        ]


def _find_dependencies(value):
    if isinstance(value, dict):
        return (
            {value["$ref"]}
            if list(value) == ["$ref"]
            else _find_dependencies(list(value.values()))
        )
    return (
        set().union(*map(_find_dependencies, value))
        if isinstance(value, list)
        else set()
    )
