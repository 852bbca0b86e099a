import json

import pytest

from salesloom.jobs.uploads import ingest_uploads
from salesloom.sources.catalog import (
    FILE_NAMES,
    load_catalog,
    read_table,
    register_views,
)
from salesloom.sources.csv_files import read_csv
from salesloom.sources.schemas import OIL, SCHEMAS, UPLOADED_LINES
from tests.comparison import assert_rows
from tests.made_up import EDGE_CASE_LINES, day
from tests.sessions import settings

TRICKY_TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#hash",
    "é́",
    "null",
    None,
]


def test_large_csv_is_split_into_partitions_and_preserves_row_order(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("n,label\n" + "".join(f'{n},"a,b"\n' for n in range(1, 3_001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert read_csv(spark, str(path)).rdd.getNumPartitions() > 4
        numbered_df = read_csv(spark, str(path), order="line_no")
        assert_rows(
            numbered_df.select("line_no", "n"), [(n, n) for n in range(1, 3_001)]
        )


def test_multiline_csv_leaves_other_files_splittable(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('n,label\n1,"two\nlines"\n')
    (tmp_path / "c.csv").write_text(
        "n,label\n" + "".join(f"{n},x\n" for n in range(2, 5_001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert read_csv(spark, str(tmp_path)).rdd.getNumPartitions() > 6
        numbered_df = read_csv(spark, str(tmp_path), order="line_no")
        assert_rows(
            numbered_df, [(1, 1, "two\nlines"), *((n, n, "x") for n in range(2, 5_001))]
        )


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text("n,x,flag,label\r\n1,1.5,True,a\r\n2,,False,\r\n")
    assert_rows(
        read_csv(spark, str(path)), [(1, 1.5, True, "a"), (2, None, False, None)]
    )


@pytest.mark.parametrize(
    "text", ["date,dcoilwtico\n2015-01-01,cheap\n", "price,day\n1,2\n"]
)
def test_read_csv_raises_on_malformed_row_or_header_mismatch(spark, tmp_path, text):
    path = tmp_path / "prices.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(path), SCHEMAS[OIL]).collect()


def test_load_catalog_reports_all_missing_inputs(spark, tmp_path):
    (tmp_path / "oil_prices.csv").write_text("date,dcoilwtico\n")
    with pytest.raises(
        FileNotFoundError, match="daily_sales.*holiday_events"
    ) as exc_info:
        load_catalog(spark, str(tmp_path))
    assert "oil_prices" not in str(exc_info.value)


def test_catalog_supports_custom_file_names_and_registers_views(spark, tmp_path):
    (tmp_path / "quotes 2015.txt").write_text(
        "date,dcoilwtico\n2015-01-01,\n2015-01-02,50.5\n"
    )
    (tmp_path / FILE_NAMES).write_text(json.dumps({OIL: "quotes 2015.txt"}))
    register_views(load_catalog(spark, str(tmp_path), [OIL]))
    assert_rows(
        spark.sql("SELECT * FROM oil_prices"),
        [("2015-01-01", None), ("2015-01-02", 50.5)],
    )


def test_uploaded_lines_are_parsed_or_quarantined_with_raw_text(
    spark, awkward_folder, tmp_path
):
    lines_df = read_table(spark, awkward_folder, UPLOADED_LINES).filter(
        "file_name = 'a.csv'"
    )
    accepted_df, quarantined_df = ingest_uploads(lines_df, str(tmp_path))
    assert_rows(
        accepted_df.drop("line_id", "file_name"),
        [
            (1, day(2), 3, "TEA", 1.5, 0),
            (2, day(2), 3, 'PIE 12", large', -1000.0, None),
            (3, None, -4, " padded ", 0.5, None),
            (2**63 - 1, None, 1, None, None, 7),
        ],
    )
    expected_rejects = [
        ("a.csv", line_no, line)
        for line_no, line in enumerate(EDGE_CASE_LINES, 1)
        if line
    ][5:]
    assert_rows(quarantined_df.select("file_name", "line_no", "line"), expected_rejects)
    assert (
        quarantined_df.filter("line LIKE '%$8.40%'").first().problem
        == "sales is not a number"
    )
