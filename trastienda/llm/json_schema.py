"""Validate JSON values stored as Spark variants against a JSON Schema."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.llm.documents import let

# Maps each JSON type to a regex for the corresponding Spark variant type names.
_VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    *_OBJECT_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {"title", "description", "default", "examples", "$schema"}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array of `code:path` violations, empty if the value is valid or absent (SQL null).

    Supports the keywords `type`, `enum`, `minimum`, `maximum`, `properties`, `required`, `items`
    and a boolean `additionalProperties`. Any other constraint raises a ValueError.
    """
    unsupported = schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS
    if not isinstance(schema.get("additionalProperties", True), bool):
        unsupported.add("additionalProperties")
    if unsupported:
        raise ValueError(f"unsupported keywords at {path}: {sorted(unsupported)}")

    def has_type(*names: str) -> Column:
        return F.schema_of_variant(value).rlike(
            f"^({'|'.join(_VARIANT_TYPES[n] for n in names)})"
        )

    violations = []
    if types := schema.get("type"):
        violations.append(
            _violation_if(
                ~has_type(*[types] if isinstance(types, str) else types), "type", path
            )
        )
    if "enum" in schema:
        allowed = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        violations.append(_violation_if(~F.to_json(value).isin(allowed), "enum", path))
    number = F.when(has_type("number"), value.try_cast("double"))
    if "minimum" in schema:
        violations.append(_violation_if(number < schema["minimum"], "minimum", path))
    if "maximum" in schema:
        violations.append(_violation_if(number > schema["maximum"], "maximum", path))
    if "items" in schema:
        items = value.try_cast("array<variant>")
        item_violations = F.transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(F.flatten(item_violations))
    if schema.keys() & _OBJECT_KEYWORDS:
        members = value.try_cast("map<string, variant>")
        violations.append(
            let(members, lambda bound: _find_property_violations(bound, schema, path))
        )
    return _merge_violations(violations)


def _find_property_violations(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    violations = [
        _violation_if(~F.map_contains_key(members, name), "required", f"{path}.{name}")
        for name in schema.get("required", [])
    ]
    for name, property_schema in properties.items():
        member = F.try_element_at(members, F.lit(name))
        violations.append(find_violations(member, property_schema, f"{path}.{name}"))
    if not schema.get("additionalProperties", True):
        extra_keys = F.filter(
            F.map_keys(members), lambda name: ~name.isin(list(properties))
        )
        violations.append(
            F.transform(
                extra_keys, lambda name: F.concat(F.lit(f"unexpected:{path}."), name)
            )
        )
    return _merge_violations(violations)


def _violation_if(condition: Column, code: str, path: str) -> Column:
    return F.when(condition, F.array(F.lit(f"{code}:{path}")))


def _merge_violations(arrays: list[Column]) -> Column:
    empty_array = F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array_compact(F.array(empty_array, *arrays))))
