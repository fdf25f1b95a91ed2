"""Canonical JSON and JSON Schema validation as column expressions.

Schemas are data, so a table may describe any number of tools. The keywords in ``_KEYWORDS`` are
checked at any depth, among them ``anyOf``, ``oneOf``, ``allOf``, ``not`` and ``$ref`` within the
schema. Any other keyword that could forbid a value is reported, so nothing passes unseen.

A value is walked down level by level. Each alternative of a *choice* gathers its faults apart, in a
scope of its own. The choices are then settled from the innermost outwards.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotally.llm.expressions import let

# The keywords that are checked, and how each is read. A nested schema is read as its text.
_KEYWORD_TYPES = {
    **dict.fromkeys(["type", "const", "pattern", "$ref", "not"], "string"),
    **dict.fromkeys(["items", "additionalProperties"], "string"),
    **dict.fromkeys(["required", "allOf", "anyOf", "oneOf"], "array<string>"),
    **dict.fromkeys(
        ["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"], "double"
    ),
    **dict.fromkeys(["minLength", "maxLength", "minItems", "maxItems"], "long"),
    "uniqueItems": "boolean",
    "enum": "array<variant>",
    "properties": "map<string, string>",
}
# The keywords that forbid nothing.
_ANNOTATION_KEYWORDS = [
    "$schema",
    "$id",
    "$comment",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
    "readOnly",
    "writeOnly",
]
_RULES_SCHEMA = ", ".join(
    [
        *(f"`{name}` {kind}" for name, kind in _KEYWORD_TYPES.items()),
        "unreadable string",
    ]
)
# What the first character of canonical JSON says about the value. Any other begins a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_ERRORS_TYPE = "array<struct<scope string, text string>>"
_COMBINATORS_TYPE = (
    "array<struct<scope string, path string, keyword string, scopes array<string>>>"
)
_ROOT_SCOPE = ""


def parse_json_strict(text: Column) -> Column:
    """A JSON text as a variant, which prints with sorted keys and no spaces.

    It is null unless the text is exactly one value without a repeated key. The parser stops after
    the first value, so the text is put in an array before a marker that it cannot contain.
    """
    marker = F.md5(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(pair, "$[1]", "string") == marker, F.try_parse_json(text)
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Where a canonical JSON text breaks a schema, as sorted texts such as ``$.days: maximum``.

    What could not be checked reads ``unsupported_keyword $.days: multipleOf`` or
    ``malformed_schema $.days``. A null schema allows everything.
    """

    def descend(state: Column) -> Column:
        return let(
            F.transform(state["pending"], lambda node: _validate_node(node, schema)),
            lambda visits: _record(
                pending=F.flatten(visits["pending"]),
                faults=F.concat(state["faults"], F.flatten(visits["faults"])),
                choices=F.concat(F.flatten(visits["choices"]), state["choices"]),
            ),
        )

    def repeated(step: Callable, state: Column, text: Column, opening: str) -> Column:
        """Take a step once more often than a text has an opening, but only while work is left."""
        times = F.sequence(
            F.lit(0), F.coalesce(F.regexp_count(text, F.lit(opening)), F.lit(0))
        )
        return F.aggregate(
            times,
            state,
            lambda at, _: F.when(F.size(at["pending"]) > 0, step(at)).otherwise(at),
        )

    root = _record(
        path=F.lit("$"),
        value=value,
        schema=F.coalesce(schema, F.lit("true")),
        trail=F.lit("#"),
        scope=F.lit(_ROOT_SCOPE),
        followed=_empty_array("array<string>"),
    )
    start = _record(
        pending=F.array(root),
        faults=_empty_array(_ERRORS_TYPE),
        choices=_empty_array(_COMBINATORS_TYPE),
    )
    # Through references, every level of the value may meet every object of the schema.
    walked = repeated(
        lambda state: repeated(descend, state, schema, r"\{"), start, value, r"[{\[]"
    )
    faults = let(
        walked,
        lambda end: F.aggregate(end["choices"], end["faults"], _evaluate_combinator),
    )
    outermost = F.filter(faults, lambda fault: fault["scope"] == _ROOT_SCOPE)
    return F.sort_array(F.array_distinct(outermost["text"]))


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _empty_array(array_type: str) -> Column:
    return F.array().cast(array_type)


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _to_json_text(variant: Column) -> Column:
    return F.coalesce(F.to_json(variant), F.lit("null"))


def _evaluate_combinator(faults: Column, choice: Column) -> Column:
    """Add a choice's own fault if the wrong number of its alternatives are without any."""
    passing = F.size(F.array_except(choice["scopes"], faults["scope"]))
    keyword = choice["keyword"]
    holds = (
        F.when(keyword == "anyOf", passing > 0)
        .when(keyword == "oneOf", passing == 1)
        .otherwise(passing == 0)
    )
    fault = _record(
        scope=choice["scope"], text=F.concat_ws(": ", choice["path"], keyword)
    )
    return F.when(holds, faults).otherwise(F.concat(faults, F.array(fault)))


def _resolve_ref(schema: Column, pointer: Column) -> Column:
    """The part of a schema that a pointer such as ``#/$defs/city`` names, or null."""

    def step(text: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        member = F.try_element_at(F.from_json(text, "map<string, string>"), name)
        return F.coalesce(
            member, F.get(F.from_json(text, "array<string>"), name.try_cast("int"))
        )

    tokens = F.regexp_extract_all(pointer, F.lit("/([^/]*)"), 1)
    return F.when(pointer.rlike(r"\A#(/|\z)"), F.aggregate(tokens, schema, step))


def _validate_node(node: Column, whole_schema: Column) -> Column:
    """One value's own faults and choices, and the checks that follow from its schema."""
    value = node["value"]
    kinds = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    kind = F.coalesce(F.try_element_at(kinds, F.left(value, F.lit(1))), F.lit("number"))

    def read(as_kind: str, data_type: str) -> Column:
        return F.when(
            kind == as_kind, F.try_variant_get(F.try_parse_json(value), "$", data_type)
        )

    def with_facts(known: Column) -> Column:
        reference = known["rules"]["$ref"]
        circular = F.array_contains(node["followed"], reference)
        return let(
            F.when(~circular, _resolve_ref(whole_schema, reference)),
            lambda target: _record(
                pending=_build_child_nodes(node, known, target),
                faults=_concat_arrays(
                    _find_value_errors(node, known),
                    _find_schema_errors(node, known, target),
                ),
                choices=_collect_combinators(node, known["rules"]),
            ),
        )

    facts = _record(
        kind=kind,
        rules=F.from_json(
            node["schema"], _RULES_SCHEMA, {"columnNameOfCorruptRecord": "unreadable"}
        ),
        keywords=F.try_variant_get(
            F.try_parse_json(node["schema"]), "$", "map<string, variant>"
        ),
        members=read("object", "map<string, variant>"),
        items=read("array", "array<variant>"),
        number=read("number", "double"),
        string=read("string", "string"),
    )
    return let(facts, with_facts)


def _get_combinator_subschemas(rules: Column) -> dict[str, Column]:
    negated = F.when(rules["not"].isNotNull(), F.array(rules["not"]))
    return {"anyOf": rules["anyOf"], "oneOf": rules["oneOf"], "not": negated}


def _build_check_id(node: Column, keyword: str, index: Column) -> Column:
    """A name that only one of all checks has."""
    return F.concat_ws("/", node["trail"], F.lit(keyword), index)


def _collect_combinators(node: Column, rules: Column) -> Column:
    def choice(keyword: str, schemas: Column) -> Column:
        scopes = F.transform(
            schemas, lambda _, index: _build_check_id(node, keyword, index)
        )
        place = {"scope": node["scope"], "path": node["path"]}
        return _record(**place, keyword=F.lit(keyword), scopes=scopes)

    listed = F.array(
        *(choice(*entry) for entry in _get_combinator_subschemas(rules).items())
    )
    return F.filter(listed, lambda found: found["scopes"].isNotNull())


def _build_child_nodes(node: Column, known: Column, target: Column) -> Column:
    rules = known["rules"]

    def inner(path: Column, value: Column, schema: Column, index: Column) -> Column:
        return _record(
            path=path,
            value=_to_json_text(value),
            schema=schema,
            trail=_build_check_id(node, "inner", index),
            scope=node["scope"],
            followed=_empty_array("array<string>"),
        )

    def member(entry: Column, index: Column) -> Column:
        declared = F.try_element_at(rules["properties"], entry["key"])
        schema = F.coalesce(declared, rules["additionalProperties"])
        return inner(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema, index
        )

    def item(value: Column, index: Column) -> Column:
        return inner(
            F.format_string("%s[%d]", node["path"], index), value, rules["items"], index
        )

    def same_value(keyword: str, schemas: Column) -> Column:
        def check(schema: Column, index: Column) -> Column:
            trail = _build_check_id(node, keyword, index)
            followed = node["followed"]
            return _record(
                path=node["path"],
                value=node["value"],
                schema=schema,
                trail=trail,
                scope=node["scope"] if keyword in ("allOf", "$ref") else trail,
                followed=(
                    F.array_append(followed, rules["$ref"])
                    if keyword == "$ref"
                    else followed
                ),
            )

        return F.transform(schemas, check)

    applied = {
        **_get_combinator_subschemas(rules),
        "allOf": rules["allOf"],
        "$ref": F.array(target),
    }
    children = _concat_arrays(
        F.transform(F.map_entries(known["members"]), member),
        F.transform(known["items"], item),
        *(same_value(*entry) for entry in applied.items()),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _is_valid_regex(pattern: Column) -> Column:
    """Whether a regular expression is sound. Matching with one that is not would fail the job."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.when(pattern.isNotNull(), compiled.isNotNull())


def _find_value_errors(node: Column, known: Column) -> Column:
    rules = known["rules"]
    number = known["number"]
    items = known["items"]
    # A list of types is read as its JSON text, so one test serves both forms.
    is_integer = rules["type"].contains("integer") & F.coalesce(
        number % 1 == 0, F.lit(False)
    )
    constant = _to_json_text(F.try_element_at(known["keywords"], F.lit("const")))
    different = F.array_size(F.array_distinct(F.transform(items, _to_json_text)))
    fits = F.when(
        _is_valid_regex(rules["pattern"]),
        F.regexp_like(known["string"], rules["pattern"]),
    )
    broken = {
        "not allowed": node["schema"] == "false",
        "type": ~(rules["type"].contains(known["kind"]) | is_integer),
        "enum": ~F.array_contains(
            F.transform(rules["enum"], _to_json_text), node["value"]
        ),
        "const": F.map_contains_key(known["keywords"], "const")
        & (constant != node["value"]),
        "minimum": number < rules["minimum"],
        "maximum": number > rules["maximum"],
        "exclusiveMinimum": number <= rules["exclusiveMinimum"],
        "exclusiveMaximum": number >= rules["exclusiveMaximum"],
        "minLength": F.length(known["string"]) < rules["minLength"],
        "maxLength": F.length(known["string"]) > rules["maxLength"],
        "pattern": ~fits,
        "minItems": F.array_size(items) < rules["minItems"],
        "maxItems": F.array_size(items) > rules["maxItems"],
        "uniqueItems": F.when(rules["uniqueItems"], different < F.array_size(items)),
    }
    own = (
        F.when(test, F.concat(node["path"], F.lit(f": {why}")))
        for why, test in broken.items()
    )
    missing = F.transform(
        F.array_except(rules["required"], F.map_keys(known["members"])),
        lambda name: F.format_string("%s.%s: required", node["path"], name),
    )
    return _to_scoped_errors(node["scope"], _concat_arrays(F.array(*own), missing))


def _find_schema_errors(node: Column, known: Column, target: Column) -> Column:
    rules = known["rules"]
    unreadable = known["keywords"].isNull() | rules["unreadable"].isNotNull()
    malformed = (
        (unreadable & ~node["schema"].isin("true", "false"))
        | (rules["$ref"].isNotNull() & target.isNull())
        | ~_is_valid_regex(rules["pattern"])
    )
    unsupported = F.transform(
        F.filter(
            F.map_keys(known["keywords"]),
            lambda name: ~name.isin(*_KEYWORD_TYPES, *_ANNOTATION_KEYWORDS),
        ),
        lambda name: F.format_string("unsupported_keyword %s: %s", node["path"], name),
    )
    broken = F.when(malformed, F.format_string("malformed_schema %s", node["path"]))
    return _to_scoped_errors(
        F.lit(_ROOT_SCOPE), _concat_arrays(F.array(broken), unsupported)
    )


def _to_scoped_errors(scope: Column, texts: Column) -> Column:
    found = F.filter(texts, lambda text: text.isNotNull())
    return F.transform(found, lambda text: _record(scope=scope, text=text))
