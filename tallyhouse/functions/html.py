"""Extract links from potentially malformed HTML, tokenizing it in the JVM."""

import html.entities
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    length,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

# Token patterns from the HTML standard. Possessive quantifiers keep matching linear-time and avoid stack growth.
_SPACE = r"[ \t\n\f\r]"
_NAME_END = r"(?=[ \t\n\f\r/>])"
_ATTRIBUTE_SEPARATOR = r"[ \t\n\f\r/]*+"
_ATTRIBUTE_NAME = r"[^ \t\n\f\r/>][^ \t\n\f\r/>=]*+"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^ \t\n\f\r>]*+)"""
_ATTRIBUTE = rf"(?>{_ATTRIBUTE_NAME}(?:{_SPACE}*+={_SPACE}*+{_VALUE})?+)"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT_ELEMENT = rf"(script|style){_NAME_END}{_ATTRIBUTES}>.*?(?=</\1{_NAME_END}|\z)"
_ANCHOR = (
    rf"a{_NAME_END}(?:{_ATTRIBUTE_SEPARATOR}(?!href[ \t\n\f\r/>=]){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
    rf"href{_SPACE}*+={_SPACE}*+((?>{_VALUE})){_ATTRIBUTES}>"
)
_OTHER_TAG = rf"/?[a-z][^ \t\n\f\r/>]*+{_ATTRIBUTES}|[!?/][^>]*+"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_RAW_TEXT_ELEMENT}|{_ANCHOR}|{_OTHER_TAG})"
_HREF_GROUP = 2

_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*[;=]?)")


def _decode_entity(match: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, so '?a=1&copy=2' is left unchanged."""
    name = match[1]
    return (
        html.unescape(match[0])
        if name.startswith("#")
        else html.entities.html5.get(name, match[0])
    )


@arrow_udf(ArrayType(StringType()))
def _decode_entities(lists: pa.Array) -> pa.Array:
    values = lists.values
    has_ampersand = pc.match_substring(values, "&")
    decoded = [
        _ENTITY.sub(_decode_entity, value)
        for value in values.filter(has_ampersand).to_pylist()
    ]
    values = pc.replace_with_mask(values, has_ampersand, pa.array(decoded, values.type))
    return pa.ListArray.from_arrays(lists.offsets, values)


def _unquote(value: Column) -> Column:
    is_quoted = value.startswith('"') | value.startswith("'")
    return when(is_quoted, substring(value, 2, length(value) - 2)).otherwise(value)


def anchor_targets(page: Column | str) -> Column:
    """Extract the ``href`` values of a page's anchor tags in document order, with entities decoded.

    Handles any case or quoting style, as well as unclosed tags. Comments, scripts, styles and other elements'
    attributes are skipped. A null page returns an empty array.
    """
    raw_hrefs = regexp_extract_all(coalesce(page, lit("")), lit(_MARKUP), _HREF_GROUP)
    return _decode_entities(transform(array_remove(raw_hrefs, ""), _unquote))
