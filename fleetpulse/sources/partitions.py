"""Encode and decode partition values for Hive-style directory names."""

import re
from collections.abc import Collection, Iterable, Sequence
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

# A table's partition column values; reads may specify just the leading ones. Sets of these are
# metadata comparable in size to the table's directory listing, which Spark also keeps on the driver.
Partition = tuple[str | None, ...]

# Spark's marker for null partition values, and the characters it percent-encodes.
_NULL_MARKER = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
# Stays within the 255-byte file name limit even if every byte is escaped.
_MAX_VALUE_BYTES = 72
# Prefix for the SHA-256 digest that replaces an oversized value.
DIGEST_PREFIX = "~"


def short_value(value: str | None) -> str | None:
    """Return the value, or its digest if too long for a directory name. Both identify the same partition."""
    if value is not None and len(value.encode()) > _MAX_VALUE_BYTES:
        return DIGEST_PREFIX + sha256(value.encode()).hexdigest()
    return value


def normalize_partitions(partitions: Iterable[Partition]) -> set[Partition]:
    """Hash oversized values so partitions derived from rows and from directory names are comparable."""
    return {tuple(map(short_value, partition)) for partition in partitions}


def is_long_value_sql(column: str) -> str:
    """Return a SQL predicate that is true when `short_value` would hash the column's value."""
    return f"octet_length({column}) > {_MAX_VALUE_BYTES}"


def _shorten_value_sql(column: str) -> str:
    return f"if({is_long_value_sql(column)}, '{DIGEST_PREFIX}' || sha2({column}, 256), {column})"


def stored_value(value: str | None) -> str | None:
    """Encode values Spark cannot store ('', its null marker, NUL characters) as `__` followed by hex."""
    value = short_value(value)
    if value is not None and (value[:2] in ("", "__") or "\0" in value):
        return f"__{_to_hex(value)}"
    return value


def encode_value_sql(column: str) -> str:
    """Return the SQL equivalent of `stored_value`."""
    needs_hex = f"NOT {is_long_value_sql(column)} AND (left({column}, 2) IN ('', '__') OR contains({column}, chr(0)))"
    return f"if({needs_hex}, '__' || hex({column}), {_shorten_value_sql(column)})"


def decode_value_sql(expr: str) -> str:
    """Return a SQL expression that reverses the hex encoding applied by `stored_value`."""
    return f"if(startswith({expr}, '__'), string(unhex(substr({expr}, 3))), {expr})"


def _to_hex(text: str) -> str:
    return text.encode().hex().upper()


def get_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Return the partition directory relative to the table root."""
    encoded = (stored_value(value) or _NULL_MARKER for value in partition)
    escaped = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in encoded
    )
    return "/".join(f"{column}={text}" for column, text in zip(columns, escaped))


def partition_value_sql(path_expr: str, levels_up: int) -> str:
    """Return a SQL expression that parses the partition value from the directory `levels_up` above a file."""
    escaped = (
        f"substring_index(split_part({path_expr}, '/', {-1 - levels_up}), '=', -1)"
    )
    return decode_value_sql(
        f"nullif(url_decode(replace({escaped}, '+', '%2B')), '{_NULL_MARKER}')"
    )


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a non-null predicate matching rows in the given partitions, which must all have the same depth."""
    if not partitions:
        return F.lit(False)
    depth = len(next(iter(partitions)))
    # Hex encoding makes any value safe to inline in SQL, so thousands of partitions take one JVM call.
    key_exprs = ", ".join(
        f"nvl(hex({_shorten_value_sql(column)}), 'null')" for column in columns[:depth]
    )
    keys = (
        "/".join("null" if v is None else _to_hex(v) for v in values)
        for values in normalize_partitions(partitions)
    )
    return F.expr(f"concat_ws('/', {key_exprs}) IN ({', '.join(map(repr, keys))})")
