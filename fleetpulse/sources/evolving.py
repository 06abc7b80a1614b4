"""Schema evolution for tables that gain columns as devices send new fields."""

import json
import re
from collections.abc import Mapping, Sequence

from fleetpulse.operators.landing import OVERFLOW_FIELDS_COLUMN, AddedField, wider_type
from fleetpulse.sources.table import Table

# Intermediate columns used during parsing, which new fields must not shadow.
_RESERVED_COLUMNS = (
    "file_path",
    "line_no",
    "arrived_at",
    "line_text",
    "parse_status",
    "reason",
)
_SCHEMA_LOG_FILE = "fields.json"
_MAX_WRITE_CONFLICTS = 20


class EvolvingTable(Table):
    """A table that logs schema changes alongside its data, so readers never merge Parquet footers.

    Files that predate a column are not rewritten and return null for it. When a column's type is
    widened, new files store it under a new physical name, and the columns are coalesced on read.
    """

    def current(self) -> Table:
        return self.with_fields(self.added_fields())

    def with_fields(self, fields: Sequence[AddedField]) -> Table:
        """Return the table pinned to the given added fields, ignoring concurrent schema changes."""
        entries = self._entries(self.fs.names_in(self._log)) if fields else []
        physical_columns = {}
        for field in fields:
            column_history = [
                (entry.column, entry.kind)
                for entry in entries
                if entry.member == field.member
            ]
            if type_index := [dtype for _, dtype in column_history].index(field.kind):
                physical_columns[field.column] = dict(column_history[: type_index + 1])
        schema = {**self.declared, **{field.column: field.kind for field in fields}}
        return Table(
            self.spark,
            self.path,
            schema,
            self.partition_by,
            self.cluster_by,
            physical_columns,
        )

    def added_fields(self) -> list[AddedField]:
        """Return the added fields with their current types, oldest first."""
        return _resolve_current_fields(self._entries(self.fs.names_in(self._log)))

    def widen(self, field_types: Mapping[str | None, str]) -> None:
        """Add or widen nullable columns to fit the given JSON field types. Declared columns never change."""
        self.claim()
        for _ in range(_MAX_WRITE_CONFLICTS):
            versions = self.fs.names_in(self._log)
            entries = self._entries(versions)
            fields = {field.member: field for field in _resolve_current_fields(entries)}
            used_names = {name.lower() for name in (*self.declared, *_RESERVED_COLUMNS)}
            used_names |= {entry.column.lower() for entry in entries}
            new_entries = []
            for json_key in sorted(
                field_types, key=lambda name: (not str(name).islower(), str(name))
            ):
                field = fields.get(json_key)
                dtype = (
                    wider_type(field.kind, field_types[json_key])
                    if field
                    else field_types[json_key]
                )
                if not field or dtype != field.kind:
                    name = _make_unique_column_name(
                        f"{field.column}_as_{dtype}" if field else json_key, used_names
                    )
                    new_entries.append(AddedField(json_key, name, dtype))
                    used_names.add(name.lower())
            if not new_entries:
                return
            self.fs.publish_folder(
                f"{self._log}/{len(versions):08d}",
                _SCHEMA_LOG_FILE,
                json.dumps(new_entries),
            )
        raise OSError(f"could not record new fields under {self._log}")

    @property
    def _log(self) -> str:
        return f"{self.path}/_schema"

    def _entries(self, versions: Sequence[str]) -> list[AddedField]:
        records = (
            self.fs.read_text(f"{self._log}/{version}/{_SCHEMA_LOG_FILE}")
            for version in versions
        )
        return [
            AddedField(*field) for record in records for field in json.loads(record)
        ]


def _resolve_current_fields(entries: Sequence[AddedField]) -> list[AddedField]:
    """Collapse log entries to one field per JSON key, keeping the first column name and the latest type."""
    fields = {}
    for entry in entries:
        fields[entry.member] = fields.get(entry.member, entry)._replace(kind=entry.kind)
    return list(fields.values())


def _make_unique_column_name(json_key: str | None, used_names: set[str]) -> str:
    """Sanitize an arbitrary JSON key into a unique column name. Spark column names are case-insensitive."""
    if json_key is None:
        return OVERFLOW_FIELDS_COLUMN
    base_name = re.sub(r"\W", "_", json_key).lstrip("_") or "field"
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name
