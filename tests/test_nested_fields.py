"""Test nested field extraction by JSON path. All records, including corrupt ones, are synthetic."""

import pytest

from playmart.loads.jobs import load_nested_fields
from tests.support import (
    assert_rows,
    data_folder,
    log_file,
    published,
    raw_folder,
    song_file,
)

LINES = {
    '{"userId": "7", "trial": {"arm": "b\\u00e9", "ts": 5.0}}': (7, "bé", 5),
    '{"arm": "a", "ts": 1, "x": {"userId": 1}, "trial": {"x": {"arm": "a"}}}': (
        None,
        None,
        None,
    ),
    '{"Trial": {"arm": "a"}, "trial": {"Arm": "a", "ts": ""}}': (None, None, None),
    '{"trial": "{\\"arm\\": \\"a\\", \\"ts\\": \\"x\\"}"}': (None, None, None),
    '{"trial": [{"arm": "a"}], "length": "long"}': (None, None, None),
    '{"trial": {"arm": 1.50, "ts": null}}': (None, "1.50", None),
    '{"trial": {"arm": [1,{"a":true}]}}': (None, '[1,{"a":true}]', None),
}
INVALID_LINES = [" ", '{"trial": {"ts": 1.5}}', '{"userId": "x"}', "[]"]
FILES = {
    '{"song_id": "S", "album": {"title": "T", "tags": ["a", "b"]}}': ("S", "T", "a"),
    '{"title": "T", "album": {"tags": []}}': (None, None, None),
    '{"album": {"tags": "[\\"a\\"]"}}': (None, None, None),
    '{"album": {"tags": {"0": "a"}}}': (None, None, None),
}


@pytest.mark.parametrize("make_folder", [data_folder, raw_folder])
def test_extracts_fields_only_when_json_path_resolves(
    spark, tmp_path, warehouse_dir, make_folder
):
    files = [song_file(text, f"songs/{i}.json") for i, text in enumerate([*FILES, "{"])]
    data_dir = make_folder(
        tmp_path / "data", lines=log_file([*LINES, *INVALID_LINES]), files=files
    )
    assert_rows(
        load_nested_fields(spark, data_dir, warehouse_dir).drop("file_path"),
        [
            ("events", line_no, *values, None, None, None)
            for line_no, values in enumerate(LINES.values(), 1)
        ]
        + [("songs", 1, None, None, None, *values) for values in FILES.values()],
    )
    assert_rows(
        [row[2:5] for row in published(spark, warehouse_dir)["rejected_nested_fields"]],
        [(9, "bad_number", "trial_ts"), (10, "bad_number", "userid")]
        + [(11, "malformed", None), (1, "malformed", None)],
    )


def test_field_specs_are_configurable_and_validated(spark, tmp_path):
    data_dir = data_folder(tmp_path, lines=log_file(['{"a": [1, {"b c": [[2.5]]}]}']))
    loaded_df = load_nested_fields(
        spark, data_dir, event_fields=["x double $.a[1]['b c'][0][0]"]
    )
    assert_rows(loaded_df.select("x"), [(2.5,)])
    for invalid_spec in (
        "x date $.a",
        "song_id string $.a",
        "reason string $.a",
        "x int $a",
    ):
        with pytest.raises(ValueError):
            load_nested_fields(spark, data_dir, event_fields=[invalid_spec])
