"""Tests for batch jobs: crash recovery, idempotency and output files."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.builders import at, payload, reading, readings, table
from tests.support.compare import assert_rows, rows
from tests.support.crashes import crash_after
from voltrail.jobs import backfill, compaction, imports, rollup, tiering
from voltrail.jobs.inspections import count_red_violations
from voltrail.sources.tables import load_readings
from voltrail.storage.versioned import VersionedTable

DAY_MINUTES = 24 * 60


def dumps(spark, *texts):
    dump_rows = [
        {"dump_id": i, "exported_at": at(0), "dump_text": text}
        for i, text in enumerate(texts)
    ]
    return table(spark, "history_dumps", dump_rows)


def test_compaction_writes_one_file_per_day_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    source_df = load_readings(spark, awkward_dir).repartition(20)
    compacted_table = compaction.compacted_table(spark, str(tmp_path))
    compaction.compact_history(source_df, compacted_table)
    first_run_df = compacted_table.read()
    assert first_run_df.groupBy().sum("source_rows").first()[0] == source_df.count()
    assert set(
        Counter(file.parent for file in tmp_path.rglob("*.parquet")).values()
    ) == {1}

    compaction.compact_history(first_run_df, compacted_table)
    assert_rows(
        compacted_table.read().drop("source_rows"),
        rows(first_run_df.drop("source_rows")),
    )


def test_backfill_merge_is_atomic_and_idempotent(spark, tmp_path):
    merged_table = backfill.merged_table(spark, str(tmp_path))
    backfill.initialize_from_history(
        readings(spark, reading(0), reading(1), reading(DAY_MINUTES)), merged_table
    )
    dumps_df = dumps(
        spark, f"[{payload(1, temperature=None)}, {payload(2)}]", f"[{payload(3)}"
    )
    with crash_after(VersionedTable, "_write"):
        backfill.merge_dumps(dumps_df, merged_table)
    assert rows(merged_table.read().select("merge_action")) == [("kept",)] * 3

    backfill.merge_dumps(dumps_df, merged_table)
    first_merge_df = merged_table.read()
    assert_rows(
        first_merge_df.select("event_time", "merge_action", "temperature"),
        [
            (at(0), "kept", 30.0),
            (at(1), "replaced", None),
            (at(2), "inserted", 30.0),
            (at(DAY_MINUTES), "kept", 30.0),
        ],
    )
    backfill.merge_dumps(dumps_df, merged_table)
    assert_rows(
        merged_table.read().drop("merge_action"),
        rows(first_merge_df.drop("merge_action")),
    )


def test_rollup_applies_out_of_order_deliveries_once_and_merges_late_rows(
    spark, tmp_path
):
    deliveries = {
        1: readings(spark, reading(0, temperature=20.0), reading(1, temperature=None)),
        2: readings(spark, reading(None)),
        3: readings(spark, reading(2, temperature=40.0), reading(DAY_MINUTES)),
    }
    for delivery_id in (3, 1, 3, 2, 1):
        rollup.merge_delivery(
            deliveries[delivery_id],
            delivery_id,
            rollup.rollup_table(spark, str(tmp_path)),
        )
    assert_rows(
        rollup.read_rollup(rollup.rollup_table(spark, str(tmp_path))),
        [
            ("a", at(0), 3, 20.0, 40.0, 30.0, 5000.0, 1, 3),
            ("a", at(DAY_MINUTES), 1, 30.0, 30.0, 30.0, 5000.0, 3, 3),
        ],
    )


@pytest.fixture
def tiers(spark, tmp_path):
    recent, archive = (
        tiering.tier_table(spark, str(tmp_path / name)) for name in ("new", "old")
    )
    seed_rows = [
        reading(-1, reading_id=1),
        reading(-1, reading_id=1),
        reading(None),
        reading(10),
    ]
    tiering.store_readings(readings(spark, *seed_rows, reading(DAY_MINUTES)), recent)
    return recent, archive


def ids_by_tier(tiers) -> list[list[int]]:
    return [sorted(row[0] for row in rows(tier.read())) for tier in tiers]


def test_archiving_with_same_cutoff_is_idempotent(tiers):
    tiering.archive_before(at(10), *tiers)
    assert ids_by_tier(tiers) == [[4, 5], [1, 1, 3]]
    versions = [tier.current() for tier in tiers]
    tiering.archive_before(at(10), *tiers)
    assert [tier.current() for tier in tiers] == versions


def test_archiving_recovers_from_crash_with_new_rows_and_new_cutoff(spark, tiers):
    with crash_after(VersionedTable, "commit"):
        tiering.archive_before(at(10), *tiers)
    assert ids_by_tier(tiers) == [[1, 1, 3, 4, 5], [1, 1, 3]]
    tiering.store_readings(readings(spark, reading(-1, reading_id=1)), tiers[0])
    tiering.archive_before(at(11), *tiers)
    assert ids_by_tier(tiers) == [[5], [1, 1, 1, 3, 4]]


def test_imports_quarantine_malformed_records_with_raw_text(spark, tmp_path):
    # The truncated JSON inputs are synthetic.
    texts = [payload(), " \t", '{"cut']
    lines = [
        {"file_id": 1, "line_no": i, "line_text": text}
        for i, text in enumerate(texts, 1)
    ]
    imports.import_json_lines(
        table(spark, "quoted_lines", lines), str(tmp_path / "lines")
    )
    imports.import_dumps(
        dumps(spark, f"[{payload()}]", "[]", '{"cut'), str(tmp_path / "dumps")
    )
    for name in ("lines", "dumps"):
        accepted_df, quarantined_df = (
            spark.read.parquet(str(tmp_path / name / f"outcome={outcome}"))
            for outcome in (imports.ACCEPTED, imports.QUARANTINED)
        )
        assert rows(accepted_df.select("device_id", "raw_text")) == [("a", None)]
        assert rows(quarantined_df.select("raw_text")) == [('{"cut',)]


def test_inspection_job_overwrites_output_and_reports_row_count(
    spark, tmp_path, capsys
):
    source_path = tmp_path / "visits.csv"
    output_path = str(tmp_path / "counts")
    # The last line intentionally has an unclosed quote.
    source_path.write_text(
        'Name,Violation Type\nInn,RED\nInn,RED\nInn,red\n,RED\nBar,BLUE\n"Open,RED\n'
    )
    for _ in range(2):
        counts = count_red_violations(spark, str(source_path), output_path)
    assert_rows(counts, [("Inn", 2), (None, 1)])
    assert spark.table("restaurant_violations").columns == ["name", "violation_type"]
    assert "2 names with red violations" in capsys.readouterr().out
