"""Shredding JSON and XML documents into typed rows, and nesting rows into JSON."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.convert import try_convert
from starforge.functions.json_text import (
    is_filled,
    json_member,
    json_objects,
    json_scalar,
    json_struct,
    parse_strict_json,
    render_json,
    strip_byte_order_mark,
)
from starforge.functions.large_json import Outline, read_large_json, tagged_scalar
from starforge.functions.xml_text import (
    is_plain_xml,
    parse_xml_children,
    plain_xml_children,
)
from starforge.operators.rows import any_of, first_matching_reason, with_computed
from starforge.session import apply_job_settings
from starforge.shipping import ship_package


@dataclass(frozen=True)
class Field:
    """An output `column`, the JSON key or XML element `name` that it is read from, and its SQL type."""

    column: str
    name: str
    sql_type: str = "string"

    @property
    def stored_type(self) -> str:
        """The column's storage type; CHAR and VARCHAR are stored as plain strings."""
        return "string" if "char" in self.sql_type else self.sql_type


def field_columns(fields: Sequence[Field]) -> dict[str, str]:
    return {field.column: field.stored_type for field in fields}


def _names(fields: Sequence[Field]) -> list[str]:
    return list(dict.fromkeys(field.name for field in fields))


@dataclass(frozen=True)
class _MemberAccessor:
    """Accessors for JSON object members, held as variants or in the tagged format of `read_large_json`."""

    scalar: Callable[[Column, str], Column]
    is_filled: Callable[[Column], Column]
    objects: Callable[[Column, list[str]], Column]

    def typed(self, element: Column, fields: Sequence[Field]) -> Column:
        """Cast an array element's fields to a typed struct; null if the element is not an object."""
        values = (
            self.scalar(element[field.name], field.sql_type).alias(field.column)
            for field in fields
        )
        return F.when(element.isNotNull(), F.struct(*values))

    def all_typed(self, objects: Column, fields: Sequence[Field]) -> Column:
        return F.transform(objects, lambda element: self.typed(element, fields))

    def any_lost(
        self, objects: Column, typed_objects: Column, fields: Sequence[Field]
    ) -> Column:
        """Return whether casting turned any value into null."""

        def has_failed_cast(raw: Column, converted: Column) -> Column:
            return any_of(
                self.is_filled(raw[field.name]) & converted[field.column].isNull()
                for field in fields
            )

        return F.array_contains(
            F.zip_with(objects, typed_objects, has_failed_cast), True
        )


_VARIANTS = _MemberAccessor(json_scalar, is_filled, json_objects)
_TAGGED = _MemberAccessor(tagged_scalar, F.isnotnull, lambda nested, _: nested)


def with_parsed_json(
    files: DataFrame, text: str, outline: Outline | None = None, root: str | None = None
) -> DataFrame:
    """Parse the `text` column into the variant `document`, falling back to `large` if a variant can't hold it.

    Both are null unless the text is strict JSON. See `read_large_json`, which receives only the texts that the
    variant parser rejected and, on failure, identifies the document by the row's other columns.
    """
    ship_package(apply_job_settings(files.sparkSession))
    parsed_df = with_computed(files, {"document": parse_strict_json(F.col(text))})
    fallback_text = F.when(F.isnull("document"), strip_byte_order_mark(F.col(text)))
    document_name = F.concat_ws(
        " ",
        *(F.col(column).cast("string") for column in files.columns if column != text)
    )
    return parsed_df.withColumn(
        "large", read_large_json(fallback_text, document_name, outline, root)
    )


def shred_json(
    files: DataFrame, text: str, fields: Sequence[Field], root: str | None = None
) -> DataFrame:
    """Flatten arrays of objects, at the top level of each document or under the key `root`, into typed rows.

    A document is accepted or rejected as a whole. An accepted one yields a row per object, with a 1-based
    `element_no`; a rejected one yields a single row with the `reason`. Undeclared keys are ignored. No shuffle.
    """
    array = F.col("document") if root is None else json_member(F.col("document"), root)

    def cast_and_validate(variants: Column) -> Column:
        representations = ((_VARIANTS, variants), (_TAGGED, F.col("large.objects")))

        def validate(typed_objects: Column) -> Column:
            reject_conditions = {
                "no_text": F.isnull(text),
                "invalid_json": F.isnull("document") & F.isnull("large"),
                "no_array": typed_objects.isNull(),
                "not_an_object": F.exists(typed_objects, F.isnull),
                "wrong_value": any_of(
                    accessor.any_lost(objects, typed_objects, fields)
                    for accessor, objects in representations
                ),
            }
            return F.struct(
                typed_objects.alias("typed"),
                first_matching_reason(reject_conditions).alias("reason"),
            )

        return _evaluate_once(
            F.coalesce(
                *(
                    accessor.all_typed(objects, fields)
                    for accessor, objects in representations
                )
            ),
            validate,
        )

    is_valid = F.isnull("reason")
    return (
        with_parsed_json(files, text, dict.fromkeys(_names(fields)), root)
        .select(
            *files.columns,
            F.inline(
                F.array(
                    _evaluate_once(
                        json_objects(array, _names(fields)), cast_and_validate
                    )
                )
            )
        )
        .withColumn(text, F.when(~is_valid, F.col(text)))
        .select(
            *files.columns,
            "reason",
            F.posexplode_outer(F.when(is_valid, F.col("typed")))
        )
        .filter(~is_valid | F.isnotnull("pos"))
        .select(
            *files.columns, (F.col("pos") + 1).alias("element_no"), "col.*", "reason"
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. An extra plan step would copy the whole file again."""
    return F.get(F.transform(F.array(value), func), 0)


def shred_nested_json(
    files: DataFrame,
    text: str,
    parent_fields: Sequence[Field],
    key: str,
    child_fields: Sequence[Field],
) -> DataFrame:
    """Flatten a top-level array of objects into one row per child object in each one's `key` array.

    `element_no` and `child_no` are 1-based positions. Nothing is rejected: elements that aren't
    objects are skipped, and values of the wrong type become null.
    """
    outline = {
        **dict.fromkeys(_names(parent_fields)),
        key: dict.fromkeys(_names(child_fields)),
    }

    def cast_nested_objects(accessor: _MemberAccessor, objects: Column) -> Column:
        def cast_parent_and_children(element: Column) -> Column:
            children = accessor.all_typed(
                accessor.objects(element[key], _names(child_fields)), child_fields
            )
            return F.struct(
                accessor.typed(element, parent_fields).alias("parent"),
                children.alias("children"),
            )

        return F.transform(objects, cast_parent_and_children)

    passthrough_cols = [name for name in files.columns if name != text]
    variants = json_objects(F.col("document"), list(outline))
    typed_objects = F.coalesce(
        cast_nested_objects(_VARIANTS, variants),
        cast_nested_objects(_TAGGED, F.col("large.objects")),
    )
    return (
        with_parsed_json(files, text, outline)
        .select(*passthrough_cols, F.posexplode(typed_objects))
        .select(
            *passthrough_cols,
            (F.col("pos") + 1).alias("element_no"),
            "col.parent.*",
            "col.children"
        )
        .select("*", F.posexplode("children").alias("child_index", "child"))
        .filter(F.isnotnull("child"))
        .select("*", (F.col("child_index") + 1).alias("child_no"), "child.*")
        .drop("children", "child_index", "child")
    )


@dataclass(frozen=True)
class XmlLayout:
    """The namespace and root element of a document type, and the fields read from the root's children."""

    namespace: str
    root: str
    fields: tuple[Field, ...]


def shred_xml(
    df: DataFrame,
    text: str,
    layout: XmlLayout,
    contains: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a typed column per field, from the first matching child element, and `reason` if the document is invalid.

    Rows with a null document are dropped. `contains` maps element names to substrings; a document is kept
    only if, for every entry, some child with that name contains the substring.
    """
    contains = contains or {}
    element_names = list(dict.fromkeys([*_names(layout.fields), *contains]))
    parsed_df = _with_children(
        df.filter(F.isnotnull(text)), F.col(text), layout, element_names
    )
    texts = {
        name: F.col("_xml.texts")[index] for index, name in enumerate(element_names)
    }
    for name, substring in contains.items():
        parsed_df = parsed_df.filter(_any_contains(texts[name], substring))
    values = {
        field.column: try_convert(F.get(texts[field.name], 0), field.sql_type)
        for field in layout.fields
    }
    return parsed_df.withColumns({**values, "reason": F.col("_xml.reason")}).drop(
        "_xml"
    )


def _with_children(
    df: DataFrame, document: Column, layout: XmlLayout, element_names: Sequence[str]
) -> DataFrame:
    """Add `_xml`, the result of `parse_xml_children`. Plain documents take a fast path and pass null to the parser."""
    df = with_computed(
        df, {"_plain": is_plain_xml(document, layout.namespace, layout.root)}
    )
    is_plain = F.col("_plain")
    fast_path_result = F.struct(
        F.lit(None).alias("reason"),
        plain_xml_children(document, element_names).alias("texts"),
    )
    parser_result = parse_xml_children(
        F.when(~is_plain, document), layout.namespace, layout.root, element_names
    )
    return with_computed(
        df, {"_xml": F.when(is_plain, fast_path_result).otherwise(parser_result)}
    ).drop("_plain")


def _any_contains(texts: Column, substring: str) -> Column:
    return F.exists(texts, lambda text: text.contains(substring))


def json_array(documents_df: DataFrame, count: int) -> DataFrame:
    """Return one row whose `json_text` is a JSON array of up to `count` arbitrary documents."""
    entries = F.array_join(F.collect_list("json_text"), ",")
    return documents_df.limit(count).agg(
        F.concat(F.lit("["), entries, F.lit("]")).alias("json_text")
    )


@dataclass(frozen=True)
class NestingSpec:
    """The structure of a nested JSON object. `parent` and `child` map JSON keys to columns."""

    parent: Mapping[str, str]
    array_key: str
    child: Mapping[str, str]


def nest_adjacent(
    df: DataFrame, group: Sequence[str], order: Sequence[str], spec: NestingSpec
) -> DataFrame:
    """Serialise each group to an ordered array in `json_text`, nesting adjacent rows of the same parent in one object.

    Intended for small inputs such as top-k results. Without `group` columns there is exactly one row, whose
    text is null if the input is empty.
    """
    entry = F.struct(
        *order,
        json_struct(spec.parent).alias("parent"),
        json_struct(spec.child).alias("child")
    )
    entries = F.col("entries")
    start_indices = F.col("starts")

    def mark_object_start(current: Column, index: Column) -> Column:
        return F.when(
            ~current.parent.eqNullSafe(F.get(entries, index - 1).parent), index
        )

    def build_nested_object(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(start_indices, index + 1), F.size(entries))
        parent_fields = (
            F.get(entries, start).parent[key].alias(key) for key in spec.parent
        )
        return F.struct(
            *parent_fields,
            F.slice(entries.child, start + 1, end - start).alias(spec.array_key)
        )

    json_text = F.when(
        F.size(entries) > 0,
        render_json(F.transform(start_indices, build_nested_object)),
    )
    return (
        df.groupBy(*group)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("starts", F.array_compact(F.transform(entries, mark_object_start)))
        .select(*group, json_text.alias("json_text"))
    )
