"""JSON Schema validation using only Spark built-in functions.

Values and schemas are Spark variants, traversed together one schema level at a time. ``anyOf``,
``oneOf``, ``not``, ``if`` and ``contains`` are *choices*: an error inside one of their branches
only fails that branch. A second pass resolves the choices bottom-up.

All assertions in the specification are validated, except for ``_UNSUPPORTED_KEYWORDS`` and
external references. Those are reported as ``unchecked`` so that no value passes silently.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    array_size,
    array_union,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    rint,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
)

_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"
# Each value/subschema pair belongs to a ``branch`` of a ``choice``; ``followed`` lists visited refs.
_PAIRS_TYPE = (
    "array<struct<path:string,value:variant,rule:variant,choice:string,branch:int,"
    "followed:array<string>>>"
)
_ERRORS_TYPE = "array<struct<choice:string,branch:int,problem:string>>"
# A choice other than ``if`` passes when between ``least`` and ``most`` of its branches fail.
_CHOICES_TYPE = (
    "array<struct<id:string,kind:string,least:int,most:int,choice:string,branch:int,"
    "problem:string>>"
)
_CONDITIONAL_KEYWORDS = ("if", "then", "else")
_NO_CHOICE = ""

_UNSUPPORTED_KEYWORDS = """
    $dynamicRef $recursiveRef additionalItems dependencies unevaluatedItems unevaluatedProperties
""".split()
# Java's regex engine recurses on each repetition of a group, so longer text can overflow the stack.
_REPEATED_GROUP, _MAX_REPEATS = r"\)[*+{]", 500
# Mutually recursive choices can grow the pair count without bound. Traversal aborts, and the value
# is reported as unchecked, once a level exceeds the per-character or the absolute limit.
_PAIRS_PER_CHARACTER, _MAX_PAIRS = 100, 500_000


def find_violations(
    value: Column, schema: Column, schema_json: Column | None = None
) -> Column:
    """Return the sorted ``keyword:path`` violations; empty if ``value`` or ``schema`` is null.

    Serialization costs more than validation, so pass ``schema_json`` if it is already available.
    """
    schema_json = to_json(schema) if schema_json is None else schema_json
    traversal = _evaluate_once(
        to_json(value),
        lambda value_json: _traverse_schema(value, value_json, schema, schema_json),
    )
    violations = _evaluate_once(traversal, _collect_violations)
    return when(value.isNotNull() & schema.isNotNull(), violations).otherwise(F.array())


def _traverse_schema(
    value: Column, value_json: Column, schema: Column, schema_json: Column
) -> Column:
    """Traverse breadth-first, returning all ``faults`` and ``choices`` and any ``pending`` pairs."""
    # The brace count bounds the schema depth. References can repeat it at each level of the value.
    rounds = when(
        schema_json.contains('"$ref"'), regexp_count(value_json, lit(r"[\[{]")) + 1
    )
    rounds = array_repeat(lit(0), coalesce(rounds, lit(1)))
    levels = array_repeat(lit(0), regexp_count(schema_json, lit(r"\{")) + 1)
    pair_limit = length(value_json).cast("long") * _PAIRS_PER_CHARACTER + length(
        schema_json
    )
    initial_state = struct(
        F.array(_make_pair(lit("$"), value, schema, _NO_CHOICE, 0))
        .cast(_PAIRS_TYPE)
        .alias("pending"),
        F.array().cast(_ERRORS_TYPE).alias("faults"),
        F.array().cast(f"array<{_CHOICES_TYPE}>").alias("choices"),
        least(pair_limit, lit(_MAX_PAIRS)).alias("room"),
    )

    def process_level(state: Column) -> Column:
        pending = state["pending"]
        level = F.size(state["choices"])
        errors = flatten(
            transform(pending, lambda pair: _check_leaf_keywords(pair, schema))
        )
        choices = flatten(
            transform(pending, lambda pair, i: _build_choices(pair, level, i))
        )
        children = transform(pending, lambda pair, i: _children(pair, level, i, schema))
        return struct(
            flatten(children).cast(_PAIRS_TYPE).alias("pending"),
            concat(state["faults"], errors.cast(_ERRORS_TYPE)).alias("faults"),
            concat(F.array(choices.cast(_CHOICES_TYPE)), state["choices"]).alias(
                "choices"
            ),
            state["room"].alias("room"),
        )

    return _while_pending(
        rounds,
        initial_state,
        lambda state: _while_pending(levels, state, process_level),
    )


def _while_pending(
    iterations: Column, initial_state: Column, step: Callable[[Column], Column]
) -> Column:
    def iterate(state: Column, _: Column) -> Column:
        should_continue = F.size(state["pending"]).between(1, state["room"])
        return when(should_continue, step(state)).otherwise(state)

    return aggregate(iterations, initial_state, iterate)


def _collect_violations(walked: Column) -> Column:
    errors = aggregate(walked["choices"], walked["faults"], _resolve_choices)
    violations = F.filter(errors, lambda error: error["choice"] == _NO_CHOICE)[
        "problem"
    ]
    unchecked = when(F.size(walked["pending"]) > 0, lit(["unchecked:$"])).otherwise(
        F.array()
    )
    return sort_array(array_union(violations, unchecked))


def _resolve_choices(faults: Column, choices: Column) -> Column:
    """Append one level's failed ``choices`` to ``faults``, sorting to group failures by choice."""
    failed_branches = transform(
        faults, lambda error: _entry(error["choice"], error["branch"], lit(-1))
    )
    headers = transform(choices, lambda choice, i: _entry(choice["id"], lit(-1), i))

    def find_failed_choices(entries: Column) -> Column:
        def is_failed_choice(entry: Column, index: Column) -> Column:
            def has_min_failures(n_branches: Column) -> Column:
                last = get(entries, index + greatest(n_branches, lit(0)))
                return last["id"].eqNullSafe(entry["id"])

            def branch_fails(keyword: str) -> Column:
                failure = _entry(
                    entry["id"], lit(_CONDITIONAL_KEYWORDS.index(keyword)), lit(-1)
                )
                return array_contains(
                    F.slice(entries, index + 2, len(_CONDITIONAL_KEYWORDS)), failure
                )

            choice = get(choices, entry["number"])
            count_out_of_range = ~has_min_failures(choice["least"]) | has_min_failures(
                choice["most"] + 1
            )
            conditional_fails = when(
                branch_fails("if"), branch_fails("else")
            ).otherwise(branch_fails("then"))
            is_violated = when(choice["kind"] == "if", conditional_fails).otherwise(
                count_out_of_range
            )
            return (entry["number"] >= 0) & is_violated

        failed_headers = F.filter(entries, is_failed_choice)
        failed_choices = transform(
            failed_headers, lambda header: get(choices, header["number"])
        )
        return transform(
            failed_choices, lambda x: struct(x["choice"], x["branch"], x["problem"])
        )

    entries = sort_array(concat(headers, failed_branches))
    new_errors = _evaluate_once(
        _evaluate_once(entries, _deduplicate_sorted), find_failed_choices
    ).cast(_ERRORS_TYPE)
    return when(F.size(choices) > 0, concat(faults, new_errors)).otherwise(faults)


def _check_leaf_keywords(pair: Column, schema: Column) -> Column:
    """Return the errors for keywords that can be validated without a subschema."""
    delimiter = when(_cast_pair_value(pair, _OBJECT).isNotNull(), "{").when(
        _cast_pair_value(pair, _ARRAY).isNotNull(), "["
    )
    # Text that cannot represent a number, boolean or null must be a string.
    delimiter = delimiter.when(
        _cast_pair_value(pair, "string").rlike(r"^[^-0-9tfn]|[ _]"), '"'
    )
    first_char = delimiter.otherwise(left(_to_json(pair["value"]), lit(1)))
    return _evaluate_once(
        first_char, lambda char: _check_type_keywords(pair, char, schema)
    )


def _check_type_keywords(pair: Column, first_char: Column, schema: Column) -> Column:
    """Validate leaf keywords, inferring the value's type from the first character of its JSON."""
    is_number = first_char.isin(*"-0123456789")
    is_string = first_char == '"'
    number = when(is_number, _cast_pair_value(pair, "double"))
    string = when(is_string, _cast_pair_value(pair, "string"))
    elements = _cast_pair_value(pair, _ARRAY)
    keys = map_keys(_cast_pair_value(pair, _OBJECT))
    actual_types = (
        when(first_char == "{", lit(["object"]))
        .when(first_char == "[", lit(["array"]))
        .when(is_string, lit(["string"]))
        .when(first_char.isin("t", "f"), lit(["boolean"]))
        .when(number % 1 == 0, lit(["number", "integer"]))
        .when(is_number, lit(["number"]))
        .otherwise(lit(["null"]))
    )

    def is_unsafe_for_keys(pattern: Column) -> Column:
        return exists(keys, lambda key: ~_is_safe_pattern(pattern, key))

    def check_keyword(keyword: Column) -> Column:
        name, setting = keyword["key"], keyword["value"]
        limit = _cast_variant(setting, "double")
        setting_str = _cast_variant(setting, "string")
        quotient = try_divide(number, limit)
        allowed_types = coalesce(
            _cast_variant(setting, "array<string>"), F.array(setting_str)
        )
        allowed_values = transform(_cast_variant(setting, _ARRAY), _to_json)
        n_distinct = array_size(array_distinct(transform(elements, _to_json)))
        failure_conditions = {
            "type": ~arrays_overlap(actual_types, allowed_types),
            "enum": ~array_contains(allowed_values, _to_json(pair["value"])),
            "const": _to_json(setting) != _to_json(pair["value"]),
            "pattern": ~regexp_like(string, setting_str),
            "minimum": number < limit,
            "maximum": number > limit,
            "exclusiveMinimum": number <= limit,
            "exclusiveMaximum": number >= limit,
            "multipleOf": F.abs(quotient - rint(quotient)) > 1e-12 * F.abs(quotient),
            "uniqueItems": (setting_str == "true")
            & (n_distinct < array_size(elements)),
        }
        sizes = {"Length": length(string), "Items": array_size(elements)}
        for suffix, size in (sizes | {"Properties": array_size(keys)}).items():
            failure_conditions |= {
                f"min{suffix}": size < limit,
                f"max{suffix}": size > limit,
            }
        patterns = map_keys(_cast_variant(setting, _OBJECT))
        is_unchecked = (
            name.isin(_UNSUPPORTED_KEYWORDS)
            | (name == "$ref") & _resolve_ref(setting_str, pair, schema).isNull()
            | (name == "pattern") & is_string & ~_is_safe_pattern(setting_str, string)
            | (name == "patternProperties") & exists(patterns, is_unsafe_for_keys)
            # These keywords had different forms in earlier JSON Schema drafts.
            | (name == "items") & _cast_variant(setting, _ARRAY).isNotNull()
            | name.startswith("exclusive") & setting_str.isin("true", "false")
        )
        violation = when(is_unchecked, concat(lit("unchecked:"), name))
        for keyword_name, is_violated in failure_conditions.items():
            violation = violation.when(
                (name == keyword_name) & is_violated, keyword_name
            )
        return concat(violation, lit(":"), pair["path"])

    def make_error(violation: Column) -> Column:
        choice = when(violation.startswith("unchecked:"), _NO_CHOICE).otherwise(
            pair["choice"]
        )
        return struct(choice, pair["branch"], violation)

    dependent_keys = flatten(
        array_compact(
            _get_dependent_settings(pair, "dependentRequired", "array<string>")
        )
    )
    missing_keys = array_except(
        _concat_non_null(
            _get_keyword(pair, "required", "array<string>"), dependent_keys
        ),
        keys,
    )
    is_false_schema = when(
        ~_cast_variant(pair["rule"], "boolean"), _to_json(pair["rule"]) == "false"
    )
    forbidden = when(is_false_schema, concat(lit("forbidden:"), pair["path"]))
    violations = _concat_non_null(
        transform(map_entries(_cast_variant(pair["rule"], _OBJECT)), check_keyword),
        transform(
            missing_keys, lambda key: format_string("required:%s.%s", pair["path"], key)
        ),
        F.array(forbidden),
    )
    return transform(F.filter(violations, lambda x: x.isNotNull()), make_error)


def _build_choices(pair: Column, level: Column, pair_index: Column) -> Column:
    """Build the choices of a subschema. For ``contains``, each array element is a branch."""
    branch_counts = {
        kind: array_size(subschemas) for kind, subschemas in _branches(pair).items()
    }
    branch_counts["contains"] = _if_keyword_present(
        pair, "contains", lambda _: array_size(_cast_pair_value(pair, _ARRAY))
    )

    def get_contains_bound(keyword: str, default: Column) -> Column:
        bound = coalesce(_get_keyword(pair, keyword, "double"), default)
        return least(greatest(bound, lit(0)), branch_counts["contains"] + 1).cast("int")

    pass_bounds = {
        "anyOf": (1, branch_counts["anyOf"]),
        "oneOf": (1, 1),
        "not": (0, 0),
        "if": (0, len(_CONDITIONAL_KEYWORDS)),
        "contains": (
            get_contains_bound("minContains", lit(1)),
            get_contains_bound("maxContains", branch_counts["contains"]),
        ),
    }

    def make_choice(kind: str, n_branches: Column) -> Column:
        choice_id = _choice_id(kind, level, pair_index)
        violation = concat(lit(f"{kind}:"), pair["path"])
        failure_bounds = (n_branches - bound for bound in reversed(pass_bounds[kind]))
        choice = struct(
            choice_id,
            lit(kind),
            *failure_bounds,
            pair["choice"],
            pair["branch"],
            violation,
        )
        return when(n_branches.isNotNull(), F.array(choice).cast(_CHOICES_TYPE))

    return _concat_non_null(
        *(make_choice(kind, n_branches) for kind, n_branches in branch_counts.items())
    )


def _children(
    pair: Column, level: Column, pair_index: Column, schema: Column
) -> Column:
    """Return the next level's pairs for the value itself, its properties and its elements."""
    path = pair["path"]
    scope = (pair["choice"], pair["branch"])
    properties = map_entries(_cast_pair_value(pair, _OBJECT))
    elements = _cast_pair_value(pair, _ARRAY)
    patterns = map_entries(_get_keyword(pair, "patternProperties", _OBJECT))

    def make_key_pair(key: Column, value: Column, subschema: Column) -> Column:
        return _make_pair(concat(path, lit("."), key), value, subschema, *scope)

    def make_property_pair(entry: Column) -> Column:
        declared_schema = try_element_at(
            _get_keyword(pair, "properties", _OBJECT), entry["key"]
        )
        matches_no_pattern = forall(
            patterns, lambda pattern: ~_try_match(pattern["key"], entry["key"])
        )
        is_additional = patterns.isNull() | matches_no_pattern
        additional_schema = when(
            is_additional, _get_keyword(pair, "additionalProperties", "variant")
        )
        return make_key_pair(
            entry["key"], entry["value"], coalesce(declared_schema, additional_schema)
        )

    def expand_pattern_properties(pattern: Column) -> Column:
        matches = F.filter(
            properties, lambda entry: _try_match(pattern["key"], entry["key"])
        )
        return transform(
            matches,
            lambda entry: make_key_pair(entry.key, entry.value, pattern["value"]),
        )

    def expand_property_names(subschema: Column) -> Column:
        return transform(
            properties["key"],
            lambda key: make_key_pair(key, key.cast("variant"), subschema),
        )

    def expand_contains(subschema: Column) -> Column:
        choice_id = _choice_id("contains", level, pair_index)
        return transform(
            elements,
            lambda value, i: _make_pair(
                _index(path, i), value, subschema, choice_id, i
            ),
        )

    def make_element_pair(value: Column, index: Column) -> Column:
        prefix_schema = get(_get_keyword(pair, "prefixItems", _ARRAY), index)
        subschema = coalesce(prefix_schema, _get_keyword(pair, "items", "variant"))
        return _make_pair(_index(path, index), value, subschema, *scope)

    def make_same_value_pair(
        subschema: Column, choice: Column, branch: Column
    ) -> Column:
        return _make_pair(
            path, pair["value"], subschema, choice, branch, pair["followed"]
        )

    def expand_branches(kind: str, subschemas: Column) -> Column:
        return transform(
            subschemas,
            lambda subschema, i: make_same_value_pair(
                subschema, _choice_id(kind, level, pair_index), i
            ),
        )

    pointer = _get_keyword(pair, "$ref", "string")
    visited_refs = concat(pair["followed"], F.array(pointer))
    ref_pair = _make_pair(
        path, pair["value"], _resolve_ref(pointer, pair, schema), *scope, visited_refs
    )
    required_schemas = _concat_non_null(
        _get_keyword(pair, "allOf", _ARRAY),
        _get_dependent_settings(pair, "dependentSchemas", "variant"),
    )
    children = _concat_non_null(
        transform(properties, make_property_pair),
        flatten(transform(patterns, expand_pattern_properties)),
        _if_keyword_present(pair, "propertyNames", expand_property_names),
        transform(elements, make_element_pair),
        _if_keyword_present(pair, "contains", expand_contains),
        transform(
            required_schemas, lambda subschema: make_same_value_pair(subschema, *scope)
        ),
        when(pointer.isNotNull(), F.array(ref_pair)),
        *(
            expand_branches(kind, subschemas)
            for kind, subschemas in _branches(pair).items()
        ),
    )
    return F.filter(children, lambda child: child["rule"].isNotNull())


def _resolve_ref(pointer: Column, pair: Column, schema: Column) -> Column:
    """Resolve a JSON Pointer within ``schema``; return null if it is unresolvable or circular."""

    def resolve_token(subschema: Column, token: Column) -> Column:
        token = try_url_decode(replace(token, lit("+"), lit("%2B")))
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        member = try_element_at(_cast_variant(subschema, _OBJECT), key)
        return coalesce(
            member, get(_cast_variant(subschema, _ARRAY), key.try_cast("int"))
        )

    is_unvisited_local_ref = pointer.rlike(r"^#(/|\z)") & ~array_contains(
        pair["followed"], pointer
    )
    tokens = regexp_extract_all(pointer, lit("/([^/]*)"))
    return when(is_unvisited_local_ref, aggregate(tokens, schema, resolve_token))


def _is_safe_pattern(pattern: Column, string: Column) -> Column:
    """Check that the regex compiles and can run on this string without failing the job."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    is_safe = (length(string) <= _MAX_REPEATS) | ~pattern.rlike(_REPEATED_GROUP)
    return compiled.isNotNull() & is_safe


def _try_match(pattern: Column, string: Column) -> Column:
    """Return whether the regex matches anywhere in the string; null if it is invalid or unsafe."""
    return when(_is_safe_pattern(pattern, string), regexp_like(string, pattern))


def _branches(pair: Column) -> dict[str, Column]:
    """Map each kind of choice to the subschemas it applies to the value itself."""
    conditional = F.array(
        *(_get_keyword(pair, name, "variant") for name in _CONDITIONAL_KEYWORDS)
    )
    return {
        **{kind: _get_keyword(pair, kind, _ARRAY) for kind in ("anyOf", "oneOf")},
        "not": _if_keyword_present(pair, "not", F.array),
        "if": _if_keyword_present(pair, "if", lambda _: conditional),
    }


def _if_keyword_present(
    pair: Column, name: str, func: Callable[[Column], Column]
) -> Column:
    setting = _get_keyword(pair, name, "variant")
    return when(setting.isNotNull(), func(setting))


def _get_dependent_settings(pair: Column, name: str, data_type: str) -> Column:
    """Return a dependency keyword's settings for the keys present in the value."""
    entries = map_entries(_get_keyword(pair, name, f"map<string,{data_type}>"))
    keys = map_keys(_cast_pair_value(pair, _OBJECT))
    return F.filter(entries, lambda entry: array_contains(keys, entry["key"]))["value"]


def _index(path: Column, index: Column) -> Column:
    return concat(path, lit("["), index.cast("string"), lit("]"))


def _choice_id(kind: str, level: Column, pair_index: Column) -> Column:
    return concat_ws(".", lit(kind), level, pair_index)


def _make_pair(
    path: Column,
    value: Column,
    subschema: Column,
    choice: Column | str,
    branch: Column | int,
    visited_refs: Column | None = None,
) -> Column:
    visited_refs = (
        F.array().cast("array<string>") if visited_refs is None else visited_refs
    )
    fields = {
        "path": path,
        "value": value,
        "rule": subschema,
        "choice": choice,
        "branch": branch,
    }
    columns = (lit(field_value).alias(name) for name, field_value in fields.items())
    return struct(*columns, visited_refs.alias("followed"))


def _entry(choice: Column, branch: Column, choice_index: Column) -> Column:
    return struct(
        choice.alias("id"), branch.alias("branch"), choice_index.alias("number")
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda entry, i: ~entry.eqNullSafe(get(ordered, i - 1)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark recomputing ``value`` per reference inside a lambda."""
    return transform(F.array(value), func)[0]


def _concat_non_null(*arrays: Column) -> Column:
    """Concatenate the arrays, skipping any that are null."""
    return flatten(F.filter(F.array(*arrays), lambda array: array.isNotNull()))


def _get_keyword(pair: Column, name: str, data_type: str) -> Column:
    return try_variant_get(pair["rule"], f"$.{name}", data_type)


def _cast_pair_value(pair: Column, data_type: str) -> Column:
    return _cast_variant(pair["value"], data_type)


def _cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _to_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))
