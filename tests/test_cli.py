import json
from datetime import date

import pytest

from flatsift import PriceCeiling, Settings
from flatsift.cli import JOBS, main
from tests.deliveries import make_listing


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        main(["clean_listings", "somewhere"])
    assert "--target" in capsys.readouterr().err


def test_rebuild_with_settings_then_query_stored_tables(
    spark, deliver, target, tmp_path, capsys
):
    input_dir = deliver(
        raw_listings=[make_listing("a"), make_listing("cheap", price=900_000)]
    )
    (tmp_path / "settings.json").write_text(json.dumps({"min_sale_price": 500_000}))
    main(
        [
            "rebuild_all_tables",
            input_dir,
            "--target",
            target,
            "--settings",
            str(tmp_path / "settings.json"),
        ]
    )
    assert "main_table" in capsys.readouterr().out

    output_path = str(tmp_path / "output")
    main(
        [
            "query_tables",
            target,
            "--sql",
            "SELECT min(Price) FROM main_table",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).first()[0] == 900_000


def test_settings_from_json():
    overrides = {
        "posted_since": "2020-01-01",
        "room_keywords": "lůžko",
        "excluded_types": ["land"],
        "rent_ceiling": {"ordinary": 1, "spacious": 2},
    }
    assert Settings.from_mapping(overrides) == Settings(
        posted_since=date(2020, 1, 1),
        room_keywords=("lůžko",),
        excluded_types=("land",),
        rent_ceiling=PriceCeiling(1, 2),
    )
    with pytest.raises(TypeError, match="min_rnet"):
        Settings.from_mapping({"min_rnet": 1})
