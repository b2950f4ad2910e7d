"""Tests for ingesting export lines and CSV dumps. All malformed lines and files are synthetic."""

import json
import random

import pytest

from flatsift import jobs, schemas
from flatsift.jobs.ingest import MALFORMED_LINES_TABLE, FAILED_CHECKS_TABLE
from flatsift.operators.reposts import FINGERPRINT
from flatsift.sources.csv_dump import write_csv_dump
from flatsift.sources.delivery import read_input
from flatsift.sources.export_lines import flatten_export_lines
from flatsift.sources.inline import create_inline_table
from flatsift.sources.tables import MAIN_TABLE, RAW_TABLE, Table
from tests.comparing import assert_same_rows, get_parquet_mtimes, get_shuffle_row_counts
from tests.deliveries import NBSP, add_input_file, make_listing

LON = "googlegeometry_location_coordinates_0"
LAT = "googlegeometry_location_coordinates_1"


def flatten(spark, payloads):
    flattened_df = flatten_export_lines(
        create_inline_table(
            spark, [(payload,) for payload in payloads], "payload string"
        )
    )
    rows = [row.asDict() for row in flattened_df.collect()]
    return {
        row.pop("payload"): {
            name: value for name, value in row.items() if value is not None
        }
        for row in rows
    }


def test_flatten_requires_single_valid_json_object_with_id(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"id":"a"}]',
        "<html>",
        '{"id":"a"',
        "{'id':'a'}",
    ]
    malformed += [
        '{"id":"a","data":{"title":"Byt',
        '{"id":"a"} x',
        '{"id":"a"}]',
        '{"id":"a"}{}',
        '{"id":"a"},{}',
    ]
    malformed += [
        '{"id":"a","x":NaN}',
        '{"id":"a","x":01}',
        '{"id":"a",}',
        '{"id":"a",1:2}',
        '{"id":"a","x":[1',
    ]
    without_id = [
        "{}",
        '{"id":null}',
        '{"id":""}',
        '{"ID":"a","data":{"id":"a","title":"Byt"}}',
    ]
    expected = dict.fromkeys(malformed, {"status": "malformed"}) | dict.fromkeys(
        without_id, {"status": "no_id"}
    )
    assert flatten(spark, expected) == expected


def test_flatten_preserves_raw_values(spark):
    long_text = 'a "1" \\ 2,\n' * 20_000
    expected = {
        ' {"id": 12.0, "data": {"priceTotal": 4.35E+6, "livingArea": -0}} ': {
            "id": "12.0",
            "data_pricetotal": "4.35E+6",
            "data_livingarea": "-0",
        },
        '{"id":"a","googleGeometry":{"location":{"coordinates":[15.120000,"49,8",3]}}}': {
            LON: "15.120000",
            LAT: "49,8",
        },
        '{"id":"a","googleGeometry":{"location":{"coordinates":[null,1e-7]}}}': {
            LAT: "1e-7"
        },
        '{"data":"gone","googleGeometry":{"location":{"coordinates":{"0":1}}},"id":"a"}': {},
        r'{"id":"a","data":{"title":" \"3+1\" ž \\","city":true,"type":[1,{"a":2}],"url":"[1]"}}': {
            "data_title": ' "3+1" ž \\',
            "data_city": "true",
            "data_type": '[1,{"a":2}]',
            "data_url": "[1]",
        },
        r'{"id":"a","x":[1.5],"data":{"type": [1.50, 2e3], "city":{ "x": 1.10,"]":[ ],"\u017e":{}} ,"url":"[ 1 ]"}}': {
            "data_type": "[1.50, 2e3]",
            "data_city": r'{ "x": 1.10,"]":[ ],"\u017e":{}}',
            "data_url": "[ 1 ]",
        },
        '{"id":"a","googleGeometry":{"location":{"coordinates":[\n[ ]]}}}': {
            LON: "[ ]"
        },
        json.dumps({"id": "a", "data": {"description": long_text, "livingArea": 5}}): {
            "data_description": long_text,
            "data_livingarea": "5",
        },
    }
    assert flatten(spark, expected) == {
        line: {"status": "ok", "id": "a", **fields} for line, fields in expected.items()
    }


def test_export_line_ingest_is_idempotent_and_quarantines_invalid_lines(
    spark, deliver, target
):
    payloads = ['{"id":"a"}', '{"id":"a"}', "{}", '{"id']
    lines = [
        {"line_id": line_id, "file_name": "f", "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]
    folder = deliver(export_lines=lines)
    for _ in range(2):
        jobs.ingest_export_lines(spark, folder, target=target)
    assert [row.id for row in read_input(spark, target, "raw_listings").collect()] == [
        "a",
        "a",
    ]
    quarantined_df = Table(spark, target, MALFORMED_LINES_TABLE).read()
    assert_same_rows(
        quarantined_df.collect(),
        [(2, "f", "{}", "no_id"), (3, "f", '{"id', "malformed")],
    )


def test_ingest_does_not_overwrite_input_raw_listings(spark, deliver):
    folder = deliver(raw_listings=[make_listing("a")])
    with pytest.raises(FileExistsError):
        jobs.ingest_export_lines(spark, folder, target=folder)
    assert read_input(spark, folder, "raw_listings").count() == 1


def test_ingest_does_not_overwrite_input_being_written_by_another_job(
    spark, deliver, tmp_path
):
    (tmp_path / RAW_TABLE / "_temporary").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        jobs.ingest_export_lines(spark, deliver(), target=str(tmp_path))


@pytest.fixture
def backlog(deliver):
    """Create three pending export files and a raw table with one valid listing and one below the minimum area."""

    def make_payload(listing_id, month_day, area=54, **data):
        data = {
            "title": "Byt 2+kk",
            "description": "",
            "offerType": "sale",
            "type": "apartment",
            **data,
        }
        data |= {
            "priceTotal": 5_400_000,
            "livingArea": area,
            "city": "Brno",
            "district": "Brno",
        }
        return json.dumps(
            {"id": listing_id, "createdAt": f"2021-{month_day}", "data": data}
        )

    payloads_by_file = {
        "export-2023-05": [
            make_payload("b", "03-01"),
            make_payload("b", "12-01"),
            make_payload("a", "12-01"),
            "{",
            make_payload("t2", "03-01", 5),
        ],
        "export-2023-06": [
            make_payload("c", "04-01"),
            make_payload("d", "05-01"),
            make_payload("other", "01-01", title="Jiný"),
            "{}",
        ],
        "export-2023-07": [
            make_payload("c", "12-01"),
            make_payload("older", "01-01"),
            make_payload("e", "02-01", title="Jiný"),
        ],
    }
    lines = [
        {"file_name": name, "payload": payload}
        for name, payloads in payloads_by_file.items()
        for payload in payloads
    ]
    numbered_lines = [
        {"line_id": line_id, **fields} for line_id, fields in enumerate(lines)
    ]
    return deliver(
        raw_listings=[make_listing("a"), make_listing("t1", area=5)],
        export_lines=numbered_lines,
    )


def assert_backlog_is_loaded(spark, target, metrics_df, runs):
    expected = [(5, 1, 2, 2, 0, 1), (4, 1, 0, 3, 1, 1), (3, 0, 1, 2, 1, 1)]
    file_names = ["export-2023-05", "export-2023-06", "export-2023-07"]
    assert_same_rows(
        metrics_df.collect(),
        [
            (*keys, *counts)
            for *keys, counts in zip(file_names, runs, expected, strict=True)
        ],
    )
    assert sorted(
        row.Id for row in Table(spark, target, MAIN_TABLE).read().collect()
    ) == ["d", "e"]


def test_export_files_are_loaded_once_and_line_counts_reconcile(spark, backlog, target):
    jobs.load_export_deliveries(spark, backlog, target=target)
    mtimes_before = get_parquet_mtimes(target)
    assert_backlog_is_loaded(
        spark,
        target,
        jobs.load_export_files(spark, backlog, target=target),
        runs=[1, 1, 2],
    )
    assert get_parquet_mtimes(target) == mtimes_before


def test_failed_load_can_be_retried(spark, backlog, target, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "merge", lambda *args, **kwargs: 1 / 0)
        jobs.load_export_files(spark, backlog, target=target)
    assert_backlog_is_loaded(
        spark,
        target,
        jobs.load_export_files(spark, backlog, target=target),
        runs=[1, 1, 1],
    )


def test_load_avoids_extra_scans_and_shuffles_of_unaffected_listings(
    spark, backlog, target, log_scans
):
    unrelated = [make_listing(f"u{i}", title=i) for i in range(1_000)]
    ineligible = [make_listing(f"x{i}", kind="land") for i in range(1_000)]
    add_input_file(backlog, "raw_listings", unrelated + ineligible)
    metrics_df = jobs.load_export_files(spark, backlog, target=target)
    assert log_scans == [1_009, 1_009]
    assert max(get_shuffle_row_counts(metrics_df, carrying=FINGERPRINT)) < 50


@pytest.mark.usefixtures("as_on_a_cluster")
def test_load_handles_nulls_duplicate_ids_and_empty_lines(spark, backlog, target):
    duplicates = [
        make_listing("a"),
        make_listing("a", price=None),
        make_listing("twin", title="A"),
        make_listing("twin", title="B"),
    ]
    add_input_file(
        backlog,
        "raw_listings",
        [*duplicates, make_listing(None, title=None), {"id": "blank"}, {}],
    )
    empty_lines = [
        {"line_id": 100 + i, "file_name": "empty", "payload": payload}
        for i, payload in enumerate(["", None])
    ]
    add_input_file(backlog, "export_lines", empty_lines)
    expected = [
        ("empty", 1, 2, 2, 0, 0, 0, 0),
        ("export-2023-05", 1, 5, 1, 2, 2, 0, 1),
        ("export-2023-06", 1, 4, 1, 0, 3, 1, 1),
        ("export-2023-07", 1, 3, 0, 1, 2, 1, 1),
    ]
    assert_same_rows(
        jobs.load_export_files(spark, backlog, target=target).collect(), expected
    )
    stored_ids = Table(spark, target, MAIN_TABLE).read().select("Id").collect()
    assert_same_rows(stored_ids, [("d",), ("e",), ("twin",), ("twin",), (None,)])


def test_csv_round_trip_is_lossless(spark, tmp_path, target):
    rng = random.Random(2)
    tokens = [",", '"', '""', "\\", '\\"', "\n", "\r", "\r\n", "\t", " "]
    tokens += [NBSP, "#", "\0", "\ufeff", "e\u0301", "🏠", "007"]

    def random_value():
        return rng.choice(
            [
                None,
                "null",
                "\\N",
                *("".join(rng.choices(tokens, k=length)) for length in range(5)),
            ]
        )

    rows = [tuple(random_value() for _ in schemas.RAW_COLUMNS) for _ in range(3_000)]
    rows += [
        schemas.RAW_COLUMNS,
        (None,) * 16,
        ("",) * 16,
        ("x" * 100_000,) * 16,
        rows[0],
    ]
    write_csv_dump(
        create_inline_table(spark, rows, schemas.RAW_LISTINGS).repartition(3),
        str(tmp_path / "dump"),
    )
    assert_same_rows(
        jobs.load_csv_dump(spark, str(tmp_path / "dump"), target=target).collect(), rows
    )


@pytest.mark.parametrize(
    ("header", "fields"),
    [
        (schemas.RAW_COLUMNS[::-1], 16),
        ((*schemas.RAW_COLUMNS, "more"), 17),
        (schemas.RAW_COLUMNS, 3),
    ],
    ids=["reordered", "extra column", "short row"],
)
def test_csv_schema_mismatch_raises_and_leaves_table_unchanged(
    spark, tmp_path, target, header, fields
):
    table = Table(spark, target, RAW_TABLE).replace(spark.range(2))
    (tmp_path / "dump.csv").write_text(
        ",".join(header) + "\n" + ",".join("x" * fields) + "\n"
    )
    with pytest.raises(Exception, match="CSV header|MALFORMED"):
        jobs.load_csv_dump(spark, str(tmp_path / "dump.csv"), target=target)
    assert table.read().count() == 2


def test_invalid_rows_are_quarantined_with_failed_checks(spark, deliver, target):
    folder = deliver(
        raw_listings=[
            make_listing("a"),
            make_listing("b", price="4 500", lon="0", lat="0"),
            make_listing("c", price=""),
        ]
    )
    add_input_file(folder, "raw_listings", [make_listing("a")])
    jobs.validate_raw_listings(spark, folder, target=target)
    quarantined_df = (
        Table(spark, target, FAILED_CHECKS_TABLE).read().select("id", "failed_checks")
    )
    assert_same_rows(
        quarantined_df.collect(),
        [("a", ["repeated_id"]), ("b", ["bad_price", "bad_coordinates"])],
    )


def test_add_czech_lookups_adds_only_missing_tables(spark, tmp_path):
    add_input_file(
        tmp_path,
        "raw_listings",
        [make_listing("a", district="Cheb", area=15, description="30 m²")],
    )
    add_input_file(
        tmp_path, "repair_exemptions", [{"id": "a", "repair_name": "undersized"}]
    )
    jobs.add_czech_lookups(spark, str(tmp_path))
    cleaned_df = jobs.clean_listings(spark, str(tmp_path))
    assert_same_rows(
        cleaned_df.select("Region", "livingArea").collect(), [("Karlovarský kraj", 15)]
    )
