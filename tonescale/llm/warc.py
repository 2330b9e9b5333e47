"""WARC record (ISO 28500) parsing and URL canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from tonescale.llm.expressions import let

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#@]+)([^?#]*)\??([^#]*)"
)
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]*|fbclid|gclid|msclkid)(=|$)"


def parse_record(record: Column) -> dict[str, Column]:
    """Parse the bytes of an uncompressed WARC record into columns. Missing or malformed fields are null.

    `status`, `headers` and `payload` come from the HTTP message in the record's content block. `headers` holds
    `(name, value)` structs in their original order, with lowercase names. The payload may be arbitrary bytes.
    """
    warc_header = _extract_header_block(record)
    content_length = coalesce(
        _extract_header_value(warc_header, "Content-Length").try_cast("int"),
        octet_length(record),
    )
    content_block = substring(
        record, octet_length(warc_header) + len(_BLANK_LINE) + 1, content_length
    )
    http_header = _extract_header_block(content_block)
    return {
        "record_id": _extract_header_value(warc_header, "WARC-Record-ID"),
        "warc_type": lower(_extract_header_value(warc_header, "WARC-Type")),
        "target_uri": btrim(
            _extract_header_value(warc_header, "WARC-Target-URI"), lit("<>")
        ),
        "warc_date": _extract_header_value(warc_header, "WARC-Date").try_cast(
            "timestamp"
        ),
        "profile": _extract_header_value(warc_header, "WARC-Profile"),
        "is_whole": (
            coalesce(
                _extract_header_value(warc_header, "WARC-Truncated"),
                _extract_header_value(warc_header, "WARC-Segment-Number"),
            ).isNull()
            & (octet_length(content_block) == content_length)
        ),
        "status": regexp_extract(http_header, r"^HTTP/\S+ +([0-9]{3})", 1).try_cast(
            "int"
        ),
        "headers": _parse_headers(http_header),
        "payload": substr(
            content_block, octet_length(http_header) + len(_BLANK_LINE) + 1
        ),
    }


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, or null if there is none."""
    return get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host and replaces an empty path with `/`. Removes credentials, the default port,
    the fragment and tracking parameters, and sorts the remaining query parameters.
    """

    def build_url(parts: Column) -> Column:
        origin = regexp_replace(
            lower(parts[0]), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
        )
        parameters = F.filter(
            split(parts[2], "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
        )
        query = nullif(array_join(sort_array(parameters), "&"), lit(""))
        path = when(parts[1] == "", "/").otherwise(parts[1])
        return when(size(parts) == 3, concat_ws("?", concat(origin, path), query))

    cleaned_url = regexp_replace(trim(url), r"[\t\r\n]", "")
    return let(
        split(
            regexp_replace(cleaned_url, f"{_URL_PATTERN}.*", "$1://$2\n$3\n$4"), "\n"
        ),
        build_url,
    )


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_header_value(header_block: Column, name: str) -> Column:
    return rtrim(
        get(
            regexp_extract_all(header_block, lit(rf"\n(?i:{name}):[ \t]*+([^\r\n]+)")),
            0,
        )
    )


def _parse_headers(header_block: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            lower(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    unfolded = regexp_replace(header_block, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\s]+:[^\r\n]*)")), parse_line
    )
