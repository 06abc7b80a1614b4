"""Parsing landed lines. The damaged ones here are corrupted on purpose."""

from fleetpulse.operators import landing
from fleetpulse.schemas import EVENT, LANDING_LINES
from tests.rows import make_df, make_json_line, values


def lines(spark, *raw_lines: str, file_path: str = "f"):
    rows = (
        {"file_path": file_path, "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines)
    )
    return make_df(spark, LANDING_LINES, rows)


def test_type_mismatch_nulls_only_affected_column(spark):
    type_mismatches = [
        ("signal_strength_dbm", "-60"),
        ("signal_strength_dbm", 2**31),
        ("connected_clients", 1.5),
        ("throughput_mbps_down", {"mean": 1}),
        ("throughput_mbps_up", [1.0]),
        ("reboot_flag", 1),
        ("error_codes", "A"),
        ("event_timestamp", "at noon"),
    ]
    raw_lines = [
        make_json_line(),
        *(make_json_line(**{column: value}) for column, value in type_mismatches),
    ]
    valid_row, *invalid_rows = (
        landing.parse_lines(lines(spark, *raw_lines)).orderBy("line_no").collect()
    )
    assert valid_row.parse_status == "ok"
    for (column, _), row in zip(type_mismatches, invalid_rows, strict=True):
        assert (row.parse_status, row[column]) == ("misfit", None)
        assert all(row[other] == valid_row[other] for other in EVENT if other != column)


def test_malformed_lines_parse_to_nulls_and_blank_lines_are_skipped(spark):
    parsed_df = landing.parse_lines(
        lines(
            spark, make_json_line()[:-1], "hello", "{'event_id': 'e'}", "3", "", " \t"
        )
    )
    assert (
        values(parsed_df, "parse_status", *EVENT)
        == [("unreadable", *[None] * len(EVENT))] * 4
    )


def test_field_names_are_case_sensitive(spark):
    parsed_df = landing.parse_lines(lines(spark, '{"Event_ID": "e", "unknown": 1}'))
    assert values(parsed_df, "parse_status", "event_id") == [("ok", None)]


def test_new_field_types_are_inferred_from_all_lines(spark):
    first_line = make_json_line(
        whole=1, mixed=1, flag=True, either=1, nested={"a": 1}, never=None
    )
    second_line = make_json_line(whole=2, mixed=1.5, either="one")
    assert landing.infer_undeclared_field_types(
        lines(spark, first_line, second_line, '{"cut": 1')
    ) == {
        **{"whole": "bigint", "mixed": "double", "flag": "boolean"},
        **dict.fromkeys(["either", "nested", "never"], "string"),
    }


def test_dynamic_keys_do_not_displace_other_fields_from_inferred_schema(
    spark, monkeypatch
):
    wide_line = make_json_line(
        **{f"client_{n}": 1 for n in range(landing.MAX_FIELDS_PER_LINE + 1)}
    )
    assert landing.infer_undeclared_field_types(
        lines(spark, wide_line, make_json_line(hops=1))
    ) == {"hops": "bigint", None: "string"}
    monkeypatch.setattr(landing, "MAX_NEW_FIELDS", 1)
    raw_lines = (make_json_line(a=1), make_json_line(hops=1), make_json_line(hops=2))
    assert landing.infer_undeclared_field_types(lines(spark, *raw_lines)) == {
        "hops": "bigint",
        None: "string",
    }


def test_partition_mismatches_are_counted_ignoring_nulls(spark):
    raw_lines = [
        make_json_line(),
        make_json_line(tenant_id="North"),
        make_json_line(tenant_id=None, event_timestamp="2025-06-20T23:00-02:00"),
    ]
    misplaced_df = landing.find_misplaced_files(
        lines(spark, *raw_lines, file_path="x/tenant_id=north/event_date=2025-06-20/f")
    )
    assert values(
        misplaced_df, "row_count", "foreign_tenant_rows", "other_date_rows"
    ) == [(3, 1, 1)]
