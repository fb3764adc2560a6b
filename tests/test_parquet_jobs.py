"""Tests that the Parquet landing jobs match a reference implementation that reads each file individually."""

import hashlib
from collections import defaultdict
from datetime import datetime

from tests.brute_force import iter_fields, children, read_parquet_file_records, spelled
from tests.helpers import assert_rows_equal, read_records
from weirhouse.plans import landing
from weirhouse.streaming import jobs

DECLARED_COLUMNS = ["comunicacion_id", "user_id", "fecha", "estado"]


def get_recent_valid_files(lake):
    return [
        file
        for file in read_parquet_file_records(lake)
        if file.updated_at >= datetime(2024, 5, 25) and not file.verdict()
    ]


def iter_validation_results(spark, lake):
    """Yield ``(file_format, file, is_invalid)`` for CSV and Parquet files; CSV results are verified by other tests."""
    csv_errors_by_path = dict(
        landing.csv_validation(spark, lake).select("file_path", "message").collect()
    )
    for file in read_records(lake, "csv_files"):
        if file["file_path"] in csv_errors_by_path:
            yield "csv", file, csv_errors_by_path[file["file_path"]] is not None
    for file in read_parquet_file_records(lake):
        yield "parquet", vars(file), file.verdict() is not None


def test_batch_and_streaming_validation_match_reference(spark, lake):
    expected = [
        (f.file_path, f.verdict(), None if f.verdict() else len(f.rows()))
        for f in read_parquet_file_records(lake)
    ]
    assert_rows_equal(landing.parquet_validation(spark, lake).drop("detail"), expected)
    assert_rows_equal(
        jobs.stream_parquet_validation(spark, lake), [row[:2] for row in expected]
    )


def test_report_groups_invalid_files_by_message_in_sorted_order(spark, lake):
    paths_by_message = defaultdict(list)
    for file in read_parquet_file_records(lake):
        paths_by_message[file.verdict()].append(file.file_path)
    expected = sorted(
        (message, len(paths), sorted(paths))
        for message, paths in paths_by_message.items()
        if message
    )
    assert landing.parquet_validation_report(spark, lake).collect() == expected


def test_validated_load_resolves_fields_by_name(spark, lake):
    def to_schema_order(row):
        envio = row["envio"] and (row["envio"]["via"], row["envio"]["costo"])
        intentos = row["intentos"] and [
            attempt and (attempt["numero"], attempt["codigo"])
            for attempt in row["intentos"]
        ]
        return *(row[name] for name in DECLARED_COLUMNS), envio, intentos

    expected = [
        (file.file_path, *to_schema_order(row))
        for file in get_recent_valid_files(lake)
        for row in file.rows()
    ]
    assert_rows_equal(landing.parquet_validated_load(spark, lake), expected)


def test_ingest_and_merge(spark, lake, tmp_path):
    source = {}
    for file in sorted(
        get_recent_valid_files(lake), key=lambda file: (file.updated_at, file.file_path)
    ):
        source |= {
            row["comunicacion_id"]: (
                *(row[name] for name in DECLARED_COLUMNS),
                file.updated_at,
            )
            for row in file.rows()
        }
    target = {
        row["comunicacion_id"]: tuple(row.values())
        for row in read_records(lake, "trusted_messages")
    }
    source.pop(None, None)
    target |= {
        key: row
        for key, row in source.items()
        if key not in target or row[4] > target[key][4]
    }
    for _ in range(2):
        assert_rows_equal(
            landing.parquet_ingest_and_merge(spark, lake, str(tmp_path)),
            target.values(),
        )


def test_declared_read_tolerates_schema_drift(spark, lake):
    expected = []
    for file in filter(lambda file: file.opened(), read_parquet_file_records(lake)):
        matched_fields = [
            (name, data_type)
            for name, data_type, _ in children(file.schema())
            if name.lower() in DECLARED_COLUMNS
        ]
        column_mapping = {
            name.lower(): name
            for name, data_type in matched_fields
            if data_type == "string"
        }
        if len(column_mapping) == len(matched_fields):
            rows = (
                file.rows(list(column_mapping.values()))
                if column_mapping
                else [{}] * file.opened().metadata.num_rows
            )
            expected += [
                (
                    file.file_path,
                    *(row.get(column_mapping.get(name)) for name in DECLARED_COLUMNS),
                )
                for row in rows or []
            ]
    assert_rows_equal(landing.parquet_declared_read(spark, lake), expected)

    quarantined_paths = {
        file.file_path for file in read_parquet_file_records(lake) if file.verdict()
    }
    assert_rows_equal(
        landing.recover_quarantined_rows(spark, lake),
        [row for row in expected if row[0] in quarantined_paths],
    )


def test_footer_scan(spark, lake):
    expected = [
        (
            file.file_path,
            ".".join(field_path),
            spelled(data_type),
            in_array,
            file.opened().metadata.num_rows,
        )
        for file in read_parquet_file_records(lake)
        if file.opened()
        for field_path, data_type, _, in_array in iter_fields(file.schema())
        if children(data_type) is None
    ]
    assert_rows_equal(landing.parquet_footer_scan(spark, lake), expected)


def test_schema_diff_and_drift_summary(spark, lake):
    files = read_parquet_file_records(lake)
    occurrences_by_drift = defaultdict(list)
    assert_rows_equal(
        landing.parquet_schema_diff(spark, lake),
        [(f.file_path, *drift) for f in files for drift in f.drift()],
    )
    for file in files:
        for drift in set(file.drift()):
            occurrences_by_drift[drift].append(
                (file.updated_at, file.opened().metadata.num_rows)
            )
    expected = [
        (
            *drift,
            len(occurrences),
            sum(n_rows for _, n_rows in occurrences),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for drift, occurrences in occurrences_by_drift.items()
    ]
    assert_rows_equal(landing.schema_drift_summary(spark, lake), expected)


def test_quarantine_preserves_file_bytes_and_is_idempotent(spark, lake, tmp_path):
    def get_size_and_checksum(content):
        return (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )

    expected = [
        (file_format, file["file_path"], *get_size_and_checksum(file["file_bytes"]))
        for file_format, file, is_invalid in iter_validation_results(spark, lake)
        if is_invalid
    ]
    for _ in range(2):
        quarantined_df = landing.quarantine_invalid_files(spark, lake, str(tmp_path))
        assert_rows_equal(quarantined_df.where("reason <> ''").drop("reason"), expected)


def test_daily_quality(spark, lake):
    metrics_by_format_and_day = defaultdict(list)
    for file_format, file, is_invalid in iter_validation_results(spark, lake):
        size = len(file["file_bytes"] or b"")
        metrics_by_format_and_day[file_format, file["updated_at"].date()].append(
            (1, size, is_invalid, size * is_invalid)
        )
    expected = [
        (*key, *map(sum, zip(*file_metrics)))
        for key, file_metrics in metrics_by_format_and_day.items()
    ]
    assert_rows_equal(landing.landing_quality_daily(spark, lake), expected)
