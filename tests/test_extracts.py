"""Tests for temporary extracts that a job exports and then reloads."""

from pathlib import Path
from urllib.parse import urlparse

from forecourt.plans.load import export_extracts, load_extracts
from forecourt.sources.store import TableStore
from tests.support import rows, write_tables


def test_temporary_extracts_are_compressed_and_round_trip(spark, tmp_path):
    # A long synthetic description with quotes and line breaks.
    description = 'Pad, "front"\r\nand rear\n' * 50
    line_items = [(i, 1, None, "part", description, 1, 2.5, 2.5) for i in range(100)]
    csv_dir = export_extracts(
        spark, write_tables(tmp_path / "data", raw_service_line_items=line_items)
    )
    files = Path(urlparse(csv_dir).path).glob("*/part-*")
    assert (
        0
        < sum(file.stat().st_size for file in files)
        < len(line_items) * len(description) / 10
    )
    assert (
        rows(
            load_extracts(csv_dir, TableStore(spark, f"{tmp_path}/out"))[
                "raw_service_line_items"
            ]
        )
        == line_items
    )
