"""Tests for task memory usage and output size when decoding many or large Parquet files, using synthetic data."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from tests.helpers import assert_rows_equal
from tests.lakes import REQUIRED_COLUMNS, parquet_bytes, write_lake
from weirhouse.operators.quarantine import Quarantine
from weirhouse.plans import landing

LANDED_AT = datetime(2024, 5, 29)


@pytest.fixture
def watch(spark, monkeypatch):
    """Coalesce all files into one partition and return a function that records a metric for each output batch."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(landing, "spread", lambda files_df: files_df.coalesce(1))

    def start_recording(metric_fn):
        metrics = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

        def instrumented_map_in_arrow(df, decode, schema):
            def decode_and_record(batches):
                for batch in decode(batches):
                    metrics.add([metric_fn(batch)])
                    yield batch

            return map_in_arrow(df, decode_and_record, schema)

        monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
        return metrics

    return start_recording


def test_load_peak_memory_does_not_scale_with_file_count(spark, tmp_path, watch):
    content = parquet_bytes(REQUIRED_COLUMNS, [{"comunicacion_id": "1"}])

    def measure_peak_memory(n_files):
        files = [(f"{i:04}.parquet", LANDED_AT, content) for i in range(n_files)]
        lake = write_lake(tmp_path / str(n_files), {"parquet_files": files})
        allocated_bytes = watch(lambda _: pa.total_allocated_bytes())
        loaded_df = landing.parquet_validated_load(spark, lake)
        assert_rows_equal(
            loaded_df.select("file_path", "comunicacion_id"),
            [(path, "1") for path, *_ in files],
        )
        return max(allocated_bytes.value)

    assert measure_peak_memory(4_400) < 1.5 * measure_peak_memory(1_100)


def test_merge_of_many_files_returns_bytes_only_for_invalid_files(
    spark, tmp_path, watch
):
    def make_parquet(i):
        return parquet_bytes(
            REQUIRED_COLUMNS, [{"comunicacion_id": str(i % 700), "estado": str(i)}]
        )

    valid = {f"{i:04}.parquet": make_parquet(i) for i in range(1_200)}
    invalid = {f"{i:04}_cut.parquet": make_parquet(i)[:-9] for i in range(0, 1_200, 45)}
    invalid |= {
        "0600.txt": make_parquet(9_999),
        "0700_empty.parquet": b"",
        "0800_unfetched.parquet": None,
    }
    files = [
        (path, LANDED_AT, data) for path, data in sorted((valid | invalid).items())
    ]
    lake = write_lake(tmp_path / "lake", {"parquet_files": files})

    output_bytes = watch(lambda batch: batch["file_bytes"].total_values_length)
    merged_df = landing.parquet_ingest_and_merge(spark, lake, f"{tmp_path}/out")
    assert_rows_equal(
        merged_df.select("comunicacion_id", "estado"),
        [(str(n % 700), str(n)) for n in range(500, 1_200)],
    )
    assert_rows_equal(
        Quarantine(spark, f"{tmp_path}/out/errors")
        .files()
        .select("file_path", "file_bytes"),
        invalid.items(),
    )
    assert sum(output_bytes.value) == sum(
        len(data) for data in invalid.values() if data
    )


def make_long_string_parquet(n_rows, length, n_different):
    """Return Parquet bytes with one attempt per row, cycling through ``n_different`` codes of ``length`` characters."""
    attempts = [
        [{"numero": 1, "codigo": str(i).ljust(length)}] for i in range(n_different)
    ]
    rows = [
        {
            "comunicacion_id": str(n % 50),
            "estado": str(n),
            "intentos": attempts[n % n_different],
        }
        for n in range(n_rows)
    ]
    return parquet_bytes(REQUIRED_COLUMNS, rows, compression="zstd", write_batch_size=8)


def test_merge_peak_memory_does_not_scale_with_file_size(spark, tmp_path, watch):
    def measure_peak_memory(n_rows):
        files = [
            (
                "long.parquet",
                LANDED_AT,
                make_long_string_parquet(n_rows, length=8_000, n_different=3),
            )
        ]
        lake = write_lake(tmp_path / str(n_rows), {"parquet_files": files})
        allocated_bytes = watch(lambda _: pa.total_allocated_bytes())
        merged_df = landing.parquet_ingest_and_merge(spark, lake).select(
            "comunicacion_id", "estado"
        )
        assert_rows_equal(
            merged_df, [(str(n % 50), str(n)) for n in range(n_rows - 50, n_rows)]
        )
        return max(allocated_bytes.value)

    assert measure_peak_memory(36_000) < 1.5 * measure_peak_memory(12_000)


def test_file_with_corrupt_last_row_yields_no_rows(spark, tmp_path):
    rows = [{"comunicacion_id": str(i), "estado": "ok"} for i in range(3_000)]
    valid_bytes = parquet_bytes(
        REQUIRED_COLUMNS,
        [*rows, {"comunicacion_id": "last"}],
        compression="none",
        write_statistics=False,
    )
    files = [
        ("bad.parquet", LANDED_AT, valid_bytes.replace(b"last", b"la\xff\xff")),
        ("good.parquet", LANDED_AT, parquet_bytes(REQUIRED_COLUMNS, rows[:1])),
    ]
    lake = write_lake(tmp_path / "lake", {"parquet_files": files})

    merged_df = landing.parquet_ingest_and_merge(spark, lake, f"{tmp_path}/out")
    assert_rows_equal(merged_df.select("comunicacion_id", "estado"), [("0", "ok")])
    assert_rows_equal(
        Quarantine(spark, f"{tmp_path}/out/errors").files().select("file_path"),
        [("bad.parquet",)],
    )
    assert_rows_equal(landing.recover_quarantined_rows(spark, lake), [])
