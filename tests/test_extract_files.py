"""Test landing and reading delimited files and declaring the raw table over them. Malformed lines are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from starloom.schemas import EXTRACT_LINES
from starloom.sources.delimited import (
    HEADER,
    parse_quoted_lines,
    read_data_lines,
    read_extract,
)
from starloom.sources.deliveries import land_files, list_landed_files
from starloom.sources.landing import land_lines, land_repartitioned, land_rows
from starloom.sources.raw_table import (
    RAW_TABLE,
    declare_raw_table,
    drop_raw_table,
    scan_raw_table,
)
from tests.support import (
    assert_same_rows,
    make_df,
    item,
    get_physical_plan,
    make_raw_df,
    collect_sorted_rows,
    session_settings,
    read_stored_files,
)

SMALL_SCHEMA = StructType().add("a", "string").add("b", "string").add("n", "double")


def test_lenient_parsing_rules(spark, tmp_path):
    expected = {
        ",x,1": ("", "x", 1.0),
        r"\N,y,\N": (None, "y", None),
        'q,"u,v",3': ("q", '"u', None),
        "short": ("short", None, None),
        "": ("", None, None),
        "l, m , -4e1 ,extra": ("l", " m ", -40.0),
        "bad,z,1d": ("bad", "z", None),
        "a,b,n": ("a", "b", None),
    }
    (tmp_path / "items.csv").write_text("\r\n".join(["a,b,n", *expected]))
    assert_same_rows(
        read_extract(spark, str(tmp_path), SMALL_SCHEMA), list(expected.values())
    )


def test_quoted_parsing_rules(spark):
    long_value = 'x",' * 20_000
    valid_cases = {
        'q,"u,v",3': ("q", "u,v", 3.0),
        '"say ""hi""",a"b," 2"': ('say "hi"', 'a"b', 2.0),
        r'"\N","",': (None, "", None),
        '"' + long_value.replace('"', '""') + '",,1': (long_value, "", 1.0),
    }
    malformed_lines = [
        "",
        "a,b",
        "a,b,1,",
        '"open,b,1',
        '"a"x,b,1',
        'a,b,1,"open',
        'a,b,"1""',
    ]
    parsed = parse_quoted_lines(
        make_df(
            spark,
            [(line,) for line in [*valid_cases, *malformed_lines]],
            "line_text string",
        ),
        SMALL_SCHEMA,
    )
    assert_same_rows(parsed.rows, list(valid_cases.values()))
    assert_same_rows(parsed.malformed, [(line,) for line in malformed_lines])


@pytest.mark.parametrize("split_bytes", ["300", "1000000"])
def test_skips_only_first_line_of_each_file_regardless_of_split_size(
    spark, warehouse, tmp_path, split_bytes
):
    lines_by_file = {
        "long.csv": ["same"] * 500,
        "blank.csv": ["", "", "x"],
        "only.csv": ["x"],
        "none.csv": [],
    }
    lines_by_file |= {f"small {n}%+.csv": ["first", f"row {n}"] for n in range(20)}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"first\nunpacked\n"))
    expected = [
        (name, line) for name, lines in lines_by_file.items() for line in lines[1:]
    ] + [("packed.csv.gz", "unpacked")]

    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        assert_same_rows(read_data_lines(spark, str(tmp_path)), expected)
        declare_raw_table(warehouse, str(tmp_path))
        assert_same_rows(
            warehouse.read(RAW_TABLE).select("order_id"), [row[1:] for row in expected]
        )
        assert_same_rows(scan_raw_table(warehouse), warehouse.read(RAW_TABLE))


def test_read_extract_uses_single_scan_without_shuffle(spark, tmp_path):
    (tmp_path / "items.csv").write_text("a\nb\n")
    df = read_extract(spark, str(tmp_path))
    assert get_physical_plan(df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(df)
    assert df.where("order_id = 'b'").count() == 1


def test_landing_preserves_values_and_rejects_unrepresentable_rows(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    texts = [
        "",
        None,
        " pad ",
        "#x",
        '"',
        'a"b',
        "\\",
        r"\\N",
        "\x00",
        "é\N{GRINNING FACE}\N{LINE SEPARATOR}",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1e300, -0.0, None, float("inf")]
    valid_rows = [item(text) for text in texts] + [
        item(price=number) for number in numbers
    ] * 2
    invalid_rows = [item(seller_state=text) for text in ("a,b", "a\nb", "a\rb", r"\N")]

    land_rows(make_raw_df(spark, [item("from the last extract")]), landing_dir)
    rejected_df = land_rows(
        make_raw_df(spark, valid_rows + invalid_rows).repartition(3), landing_dir
    )
    assert collect_sorted_rows(
        read_extract(spark, landing_dir, numerals_only=False)
    ) == collect_sorted_rows(make_raw_df(spark, valid_rows))
    assert_same_rows(rejected_df, make_raw_df(spark, invalid_rows))
    assert all(
        content.startswith(f"{HEADER}\n".encode())
        for content in read_stored_files(landing_dir).values()
    )


def test_land_lines_writes_one_ordered_file_per_source_file(spark, tmp_path):
    lines = [
        ("b.csv", 7, "b2"),
        ("a.csv", 10, "a3"),
        ("a.csv", 2, "a1"),
        ("b.csv", 0, "b1"),
        ("a.csv", 9, ""),
    ]
    land_lines(make_df(spark, lines, EXTRACT_LINES), str(tmp_path))
    assert sorted(read_stored_files(tmp_path).values()) == [b"a1\n\na3\n", b"b1\nb2\n"]


def test_high_line_numbers_do_not_split_file_or_add_lines(spark, tmp_path):
    lines = [
        ("long.csv", line_no, f"line {line_no}")
        for line_no in (199_999, 200_000, 400_000)
    ]
    land_lines(make_df(spark, lines, EXTRACT_LINES), str(tmp_path))
    assert list(read_stored_files(tmp_path).values()) == [
        b"line 199999\nline 200000\nline 400000\n"
    ]
    assert_same_rows(
        read_data_lines(spark, str(tmp_path)),
        [(name, text) for name, _, text in lines[1:]],
    )


def test_land_files_preserves_names_and_contents(spark, tmp_path):
    source_dir = tmp_path / "a delivery %41"
    landing_dir = tmp_path / "new é" / "landing"
    source_dir.mkdir()
    contents = {
        "a b%20+é.csv": b"\xef\xbb\xbfno header\r\n\n\xff",
        "packed.gz": gzip.compress(b"x"),
        "empty.csv": b"",
    }
    (source_dir / "empty.csv").write_text("stale")
    land_files(spark, str(source_dir), str(landing_dir))
    (landing_dir / "other.csv").write_bytes(b"stays")
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    landed_files = {**contents, "other.csv": b"stays"}
    expected = [
        (name, len(data), sha256(data).hexdigest())
        for name, data in landed_files.items()
    ]
    for _ in range(2):
        land_files(spark, str(source_dir), str(landing_dir))
        assert_same_rows(list_landed_files(spark, str(landing_dir)), expected)
    assert {
        path.name: data for path, data in read_stored_files(source_dir).items()
    } == contents

    (source_dir / "again").mkdir()
    (source_dir / "again" / "packed.gz").write_text("same name")
    with pytest.raises(ValueError, match="packed.gz"):
        land_files(spark, str(source_dir), str(landing_dir))


def test_raw_table_shuffles_only_per_file_aggregates(warehouse, tmp_path, as_if_large):
    (tmp_path / "items.csv").write_text("a\nb\n")
    declare_raw_table(warehouse, str(tmp_path))
    plan_lines = get_physical_plan(warehouse.read(RAW_TABLE)).splitlines()
    [exchange_child] = [
        next_line
        for line, next_line in zip(plan_lines, plan_lines[1:])
        if "- Exchange" in line
    ]
    assert "keys=[file_path" in exchange_child and "partial_min" in exchange_child


def test_landing_refuses_to_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        land_rows(make_raw_df(spark, [item()]), str(tmp_path))
    with pytest.raises(ValueError):
        land_repartitioned(spark, str(tmp_path), str(tmp_path / "landing"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_dropping_raw_table_preserves_external_files(warehouse, tmp_path):
    (tmp_path / "items.csv").write_text(f"{HEADER}\no1\n")
    files_before = read_stored_files(tmp_path)
    declare_raw_table(warehouse, str(tmp_path))
    declare_raw_table(warehouse, str(tmp_path))
    assert warehouse.spark.sql(
        f"SELECT order_id FROM {warehouse.database}.raw_orders"
    ).collect() == [("o1",)]
    drop_raw_table(warehouse)
    assert warehouse.table_names() == [] and read_stored_files(tmp_path) == files_before
