"""Convert shapes to and from well-known text (WKT, OGC Simple Features), in longitude-latitude order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    instr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    substr,
    transform,
    trim,
    upper,
    when,
)

from terraloom.functions import ColumnOrName, as_column, let
from terraloom.functions.shapes import (
    AREA,
    COLLECTION,
    MULTI,
    POINT,
    SINGLE_TYPES,
    make_validated_shape,
    dimension_of,
    make_part,
    make_vertex,
    single_type_name,
)

_EMPTY = "EMPTY"
_TYPES = [*SINGLE_TYPES, *(MULTI + name for name in SINGLE_TYPES), COLLECTION]


def _list_pattern(item: str) -> str:
    return rf"(?:{_EMPTY}|\((?:{item}(?:,(?!\))|(?=\))))++\))"


# Grammar for normalized WKT. All repetition is possessive, so even a million-vertex ring cannot overflow the stack.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:E[+-]?+\d++)?+"
_VERTEX = rf"{_NUMBER}(?: {_NUMBER}){{1,3}}+"
_POINT = rf"(?:{_EMPTY}|\({_VERTEX}\))"
_LINE = _list_pattern(_VERTEX)
_BODY_PATTERNS = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _list_pattern(_LINE),
    "MULTIPOINT": _list_pattern(f"(?:{_POINT}|{_VERTEX})"),
    "MULTILINESTRING": _list_pattern(_LINE),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_LINE)),
}
_MEMBER = (
    "(?<![A-Z])(?:"
    + "|".join(name + body for name, body in _BODY_PATTERNS.items())
    + ")"
)
_ITEM = rf"{_EMPTY}|\((?:[^()]++|\([^()]*+\))*+\)"
# Placeholder for a validated member or collection. Normalized WKT is uppercase, so it cannot collide with the input.
_VALID_MARKER = "s"


def _normalize_wkt(text: ColumnOrName) -> Column:
    """Uppercase the text, keep spaces only between ordinates, and strip a leading SRID=4326 and any Z or M tags."""
    collapsed = trim(regexp_replace(upper(text), r"\s+", " "))
    compact = regexp_replace(collapsed, r" ?([(),;]) ?", "$1")
    return regexp_replace(
        compact,
        rf"\ASRID=4326;|(?<=POINT|STRING|GON|TION) ?(?:ZM?|M)? ?(?=\(|{_EMPTY})",
        "",
    )


def _is_well_formed(text: Column) -> Column:
    """Check the syntax of normalized WKT. Collections can nest to any depth, so the innermost are validated first."""
    keyword = COLLECTION.upper()
    passes = array_repeat(lit(0), regexp_count(text, lit(keyword)))
    reduced = regexp_replace(text, _MEMBER, _VALID_MARKER)
    innermost = keyword + _list_pattern(_VALID_MARKER)
    return (
        aggregate(
            passes,
            reduced,
            lambda acc, _: regexp_replace(acc, innermost, _VALID_MARKER),
        )
        == _VALID_MARKER
    )


def _parse_geometry_type(text: Column) -> Column:
    keyword = regexp_extract(text, rf"\A([A-Z]+?)(?:{_EMPTY}|\()", 1)
    return get(
        lit(_TYPES),
        array_position(lit([name.upper() for name in _TYPES]), keyword).cast("int") - 1,
    )


def _extract_items(list_text: Column) -> Column:
    """Extract the rings of a polygon, or the lines or polygons of a multi-part shape."""
    return regexp_extract_all(substr(list_text, lit(2)), lit(_ITEM), 0)


def _extract_vertex_strings(text: Column) -> Column:
    return regexp_extract_all(text, lit(_VERTEX), 0)


def _parse_vertex(text: Column) -> Column:
    return make_vertex(
        *(split_part(text, lit(" "), lit(index)).try_cast("double") for index in (1, 2))
    )


def _parse_parts(member: Column) -> Column:
    def parse_with_dimension(dimension: Column) -> Column:
        def parse_part(text: Column) -> Column:
            rings = when(dimension == AREA, _extract_items(text)).otherwise(array(text))
            return make_part(
                dimension,
                transform(
                    rings,
                    lambda ring: transform(
                        _extract_vertex_strings(ring), _parse_vertex
                    ),
                ),
            )

        body = substr(member, instr(member, "("))
        part_texts = (
            when(member.endswith(_EMPTY), array())
            .when(dimension == POINT, _extract_vertex_strings(body))
            .when(member.startswith(MULTI.upper()), _extract_items(body))
        )
        return transform(part_texts.otherwise(array(body)), parse_part)

    return let(let(_parse_geometry_type(member), dimension_of), parse_with_dimension)


def from_wkt(text: ColumnOrName) -> Column:
    """Parse WKT into a shape. Return null if the text is null or malformed, or a coordinate is out of range.

    Parsing ignores case and extra whitespace, and drops Z and M values. Collections nested to any depth are
    flattened into the parts of one shape. An empty shape has no parts.
    """

    def parse(normalized: Column) -> Column:
        parts = flatten(
            transform(regexp_extract_all(normalized, lit(_MEMBER), 0), _parse_parts)
        )
        return when(
            _is_well_formed(normalized),
            make_validated_shape(_parse_geometry_type(normalized), parts),
        )

    return let(_normalize_wkt(text), parse)


def _listed(items: Column) -> Column:
    parenthesized = concat(lit("("), array_join(items, ", "), lit(")"))
    return replace(parenthesized, lit("()"), lit(_EMPTY))


def to_wkt(shape: ColumnOrName) -> Column:
    """Serialize a shape to WKT. Coordinates round-trip exactly through `from_wkt`."""
    shape = as_column(shape)

    def format_ring(ring: Column) -> Column:
        return _listed(
            transform(
                ring, lambda v: concat_ws(" ", v.x.cast("string"), v.y.cast("string"))
            )
        )

    def format_part(part: Column) -> Column:
        rings = transform(part.rings, format_ring)
        keyword = when(
            shape.type == COLLECTION, upper(single_type_name(part.dimension))
        )
        return concat_ws(
            " ",
            keyword,
            when(part.dimension == AREA, _listed(rings)).otherwise(get(rings, 0)),
        )

    texts = transform(shape.parts, format_part)
    body = when(
        shape.type.isin(*SINGLE_TYPES), coalesce(get(texts, 0), lit(_EMPTY))
    ).otherwise(_listed(texts))
    return concat(upper(shape.type), lit(" "), body)
