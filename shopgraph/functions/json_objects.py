"""Parse JSON objects whose keys are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Fast path: nearly all inputs are flat objects of unescaped strings, integers and literals. These are guaranteed to be
# valid and need none of the workarounds below.
_SIMPLE_VALUE_PATTERN = r'"[^"\\\x00-\x1F]*+"|true|false|null|0|-?[1-9][0-9]{0,17}+'
_SIMPLE_OBJECT_PATTERN = (
    rf'\A\{{(?:"\w++": ?(?:{_SIMPLE_VALUE_PATTERN})(?:, ?(?=")|(?=\}})))*+\}}\z'
)

# Spark's parser reformats some numbers: 1.50 becomes 1.5 and 2e3 becomes 2000.0. Where that can happen, numbers are
# quoted and prefixed with a sentinel (a Unicode noncharacter), which is removed after parsing.
_REFORMATTABLE_NUMBER_PATTERN = r"[0-9][.eE]|-0(?![0-9])"
_NUMBER_SENTINEL = "\ufdd0"
_BEFORE_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
_NUMBER_VALUE_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_MARKED_NUMBER_PATTERN = (
    rf'\A{_NUMBER_SENTINEL}(?=[-0-9])|"{_NUMBER_SENTINEL}([-+.0-9eE]+)"'
)


def _members(text: str) -> str:
    # The parser stops after one value and ignores trailing content. To detect that, parse the text as the first element
    # of an array and accept it only if the second element is the checksum appended after it.
    checksum_sql = f"string(xxhash64({text}))"
    wrapped_sql = f"""concat('[', {text}, ',{{"seal":"', {checksum_sql}, '"}}]')"""
    parsed_sql = (
        f"from_json({wrapped_sql}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    return f"transform(array({parsed_sql}), pair -> IF(get(pair, 1)['seal'] = {checksum_sql}, map_entries(pair[0]), NULL))[0]"


def json_members(text: str) -> Column:
    """Parse a JSON object into ``(key, value)`` members in source order, or null if the text is not exactly one object.

    Duplicate keys are preserved. Strings are unquoted, JSON null becomes SQL null, and all other values are returned
    as compact JSON with their original number formatting.
    """
    marked_sql = f"""regexp_replace({text}, r'{_BEFORE_NUMBER_PATTERN}{_NUMBER_VALUE_PATTERN}', '$1"{_NUMBER_SENTINEL}$2"')"""
    unmarked_sql = f"struct(member.key AS key, regexp_replace(member.value, r'{_MARKED_NUMBER_PATTERN}', '$1') AS value)"
    return F.expr(f"""CASE
            WHEN {text} IS NULL OR {text} = '' THEN NULL
            WHEN {text} = '{{}}' THEN array()
            WHEN {text} RLIKE r'{_SIMPLE_OBJECT_PATTERN}' THEN map_entries(from_json({text}, 'map<string,string>'))
            WHEN {text} RLIKE r'{_REFORMATTABLE_NUMBER_PATTERN}' THEN transform({_members(marked_sql)}, member -> {unmarked_sql})
            ELSE {_members(text)}
        END""")


def is_json_object(text: str) -> Column:
    """Check whether the text is exactly one JSON object. Simple objects are matched by regex without parsing."""
    return F.rlike(text, F.lit(_SIMPLE_OBJECT_PATTERN)) | json_members(text).isNotNull()


def get_last_member(members: Column | str, key: str) -> Column:
    """Return the last member with ``key`` in a ``json_members`` array, or null. Its ``value`` may also be null."""
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == key), F.lit(-1)
    )
