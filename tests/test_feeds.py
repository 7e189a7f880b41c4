"""Tests for parsing JSON into staging rows. All records, including corrupt ones, are synthetic."""

import gzip
import json
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from playmart.audits import jobs as audits
from playmart.loads import jobs as loads
from playmart.schemas import REJECTED_LINES, STAGING_EVENTS
from playmart.sources import feeds
from playmart.sources.delivery import Delivery
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse
from tests.support import (
    LOG_KEYS,
    as_line,
    assert_rows,
    data_folder,
    event,
    get_executed_plan,
    log_file,
    raw_folder,
    rows_of,
    settings,
    song,
    song_file,
)


def parse_lines(spark, lines, keys=LOG_KEYS):
    df = create_arrow_dataframe(spark, enumerate(lines), "no int, line_text string")
    return sorted(feeds.parse_log_lines(df, keys).collect())


def parse_songs(spark, file_contents):
    df = create_arrow_dataframe(
        spark, enumerate(file_contents), "no int, file_text string"
    )
    return sorted(feeds.parse_song_files(df).collect())


def outcomes(spark, key, column, values):
    """Map each JSON value under ``key`` to its parsed value or rejection reason."""
    parsed = parse_lines(spark, [f'{{"{key}": {value}}}' for value in values])
    return {value: row.reason or row[column] for value, row in zip(values, parsed)}


def test_integers_must_be_whole_and_in_range(spark):
    valid = {"7": 7, '"7"': 7, "7.0": 7, "0.7e1": 7, "-0": 0, '""': None, "null": None}
    valid |= {"9007199254740993.0": 2**53 + 1, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "7.5",
        "7.000000000000001",
        str(2**63),
        "1e30",
        '"x"',
        '" 7"',
        '"+7"',
        "true",
        "[7]",
    ]
    invalid += [
        "1743465600000.0001",
        "7.00000000000000000001",
        '"7.00000000000000000001"',
        "1e-400",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, '{"a": 1, "a": 2}', '"null"'], "bad_number"
    )
    assert outcomes(spark, "userId", "userid", expected) == expected

    expected_int32 = {str(2**31 - 1): 2**31 - 1, str(2**31): "bad_number"}
    assert outcomes(spark, "status", "status", expected_int32) == expected_int32


def test_doubles_must_be_finite_json_numbers(spark):
    expected = {"1.5": 1.5, '"1.5"': 1.5, "2": 2.0, "1e-7": 1e-7, '""': None}
    expected |= dict.fromkeys(
        ['"NaN"', '"Infinity"', "1e999", '"1d"', '"0x1p3"'], "bad_number"
    )
    assert outcomes(spark, "length", "length", expected) == expected


def test_strings_are_unescaped_and_other_values_load_as_json(spark):
    expected = {
        r'"a\"é "': 'a"é ',
        '""': "",
        "1979": "1979",
        "7.0": "7.0",
        "true": "true",
    }
    expected |= {'{"b":1,"a":[null]}': '{"b":1,"a":[null]}', "null": None}
    assert outcomes(spark, "song", "song", expected) == expected


def test_string_columns_preserve_numeric_literal_formatting(spark):
    literals = [
        "1.50",
        "12345678.5",
        "1e400",
        "-1E+3",
        "-0.0",
        r'[1.10,{"a\"2.0":2e0},"3.0",4]',
    ]
    assert outcomes(spark, "song", "song", literals) == {
        text: text for text in literals
    }

    line = r'{"x": {"level": 2.0}, "auth": "a\\\" 1.0", "level": 1e3, "ts": 5.0, "length": 1.50}'
    (row,) = parse_lines(spark, [line])
    assert row.reason is None
    assert (row.level, row.auth, row.ts, row.length) == ("1e3", r"a\" 1.0", 5, 1.5)


def test_jsonpaths_support_nested_objects_and_arrays(spark, tmp_path):
    lines = [
        '{"track": {"by": ["Ann", 2.50]}, "user": {"id": 7.0}}',
        '{"track": 1, "user": []}',
    ]
    raw_dir = raw_folder(tmp_path, log_file(lines))
    paths = [
        "$.track.by[0]",
        "$['track'][\"by\"][1]",
        *["$.absent"] * 15,
        "$['user']['id']",
    ]
    (tmp_path / "log_paths.json").write_text(json.dumps({"jsonpaths": paths}))
    events_df = loads.load_staging_events(spark, raw_dir).select(
        "artist", "auth", "userid"
    )
    assert_rows(events_df, [("Ann", "2.50", 7), (None, None, None)])


def test_event_column_widths_are_measured_in_bytes(spark):
    expected = {
        '"abcd"': "abcd",
        '"éé"': "éé",
        '"abcde"': "too_long",
        '"ééa"': "too_long",
    }
    assert outcomes(spark, "level", "level", expected) == expected


def test_line_must_be_exactly_one_json_object(spark):
    malformed = [
        '{"ts": 1',
        '{"ts": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "3",
        "null",
        '"{}"',
    ]
    malformed += [
        "{'ts': 1}",
        '{"ts": 01}',
        '{"length": NaN}',
        '{"song": "a\tb"}',
        '{"ts": 1,}',
    ]
    expected = dict.fromkeys(malformed, "malformed") | {
        "": "blank",
        " \t": "blank",
        " {} ": None,
    }
    assert [row.reason for row in parse_lines(spark, expected)] == list(
        expected.values()
    )


def test_key_matching_is_case_sensitive_and_top_level_only(spark):
    (row,) = parse_lines(
        spark, ['{"TS": 1, "extra": {"ts": 2}, "userid": 3, "sessionId": 4}']
    )
    assert (row.reason, row.ts, row.userid, row.session_id) == (None, None, None, 4)


def test_jsonpaths_map_keys_to_columns(spark):
    keys = ["a.b", "A.B", *LOG_KEYS[2:-1], "ts"]
    (row,) = parse_lines(spark, ['{"a.b": "x", "A.B": "y", "ts": 5}'], keys)
    assert (row.artist, row.auth, row.ts, row.userid) == ("x", "y", 5, 5)


def test_invalid_line_reports_first_error_and_raw_text(spark):
    line = '{"ts": "x", "level": "trial", "itemInSession": 1}'
    invalid, valid = parse_lines(spark, [line, "{}"])
    assert (invalid.reason, invalid.column_name, invalid.line_text) == (
        "too_long",
        "level",
        line,
    )
    assert (valid.reason, valid.column_name, valid.line_text) == (None, None, None)


def test_song_strings_are_truncated_by_code_points(spark):
    titles = ["🎵" * 200, "🎵" * 201, " x "]
    parsed = parse_songs(
        spark, [json.dumps({"title": title}, indent=2) for title in titles]
    )
    assert [(row.reason, row.title) for row in parsed] == [
        (None, title[:200]) for title in titles
    ]


def _field_strategy(field):
    if field.type == "string":
        return st.text(max_size=field.width).filter(
            lambda text: len(text.encode()) <= field.width
        )
    if field.type == "double":
        return st.floats(allow_nan=False, allow_infinity=False)
    bits = 31 if field.type == "int" else 63
    return st.integers(-(2**bits), 2**bits - 1)


EVENTS = st.fixed_dictionaries(
    {f.name: st.none() | _field_strategy(f) for f in STAGING_EVENTS.fields}
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(events=st.lists(EVENTS, min_size=10, max_size=20))
def test_valid_events_round_trip_through_json(spark, events):
    parsed = parse_lines(spark, map(as_line, events))
    assert [
        {name: row[name] for name in STAGING_EVENTS.columns} for row in parsed
    ] == events


def test_raw_json_and_parquet_inputs_load_same_rows(spark, tmp_path):
    lines = log_file([event(), "", event(ts=5)]) + log_file(
        [event(ts=6)], "logs/x/y/z/b.json"
    )
    files = [song_file(song()), song_file(song(song_id="S2"), "songs/A/B/c.json")]
    files += [song_file(" \n", "songs/blank.json"), song_file("", "songs/empty.json")]
    raw_dir = raw_folder(tmp_path / "raw", lines, files)
    parquet_dir = data_folder(tmp_path / "packed", lines=lines, files=files)
    for job, n_rows in ((loads.load_staging_events, 3), (loads.load_staging_songs, 2)):
        rows = rows_of(job(spark, raw_dir))
        assert rows == rows_of(job(spark, parquet_dir))
        assert len(rows) == n_rows


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, warehouse_dir):
    lines = [
        f"broken {i}" if i % 37 == 0 else "" if i % 5 else "{}" for i in range(1, 3001)
    ]
    raw_dir = raw_folder(tmp_path / "raw", log_file(lines))
    (tmp_path / "raw/logs/b.json.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    expected = [(i, f"broken {i}") for i in range(37, 3001, 37)] * 2

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            loads.load_staging_events(spark, raw_dir, warehouse_dir).count() == 2 * 584
        )
        errors_df = audits.load_error_report(spark, raw_dir)
    assert_rows(errors_df.select("line_no", "line_text"), expected)
    assert_rows(
        Warehouse(spark, warehouse_dir).read(REJECTED_LINES), rows_of(errors_df)
    )


def test_large_raw_logs_are_parsed_once_and_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playmart.operators.sizing.SPREAD_BYTES", 0)
    delivery = Delivery.at(spark, raw_folder(tmp_path, log_file([event()] * 9)))
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_executed_plan(delivery.good_events().where("page = 'NextSong'"))
    assert "Exchange" not in plan
    assert len(re.findall(r"from_json\(ArrayType", plan)) == 1


@pytest.mark.parametrize(
    "paths", [["$['ts']"], ["$.a[*]"] * 18, ["$[0]"] * 18, ["ts"] * 18]
)
def test_rejects_invalid_jsonpaths(spark, tmp_path, paths):
    raw_dir = raw_folder(tmp_path)
    (tmp_path / "log_paths.json").write_text(json.dumps({"jsonpaths": paths}))
    with pytest.raises(ValueError, match="path"):
        loads.load_staging_events(spark, raw_dir)


def test_key_drift_counts_duplicate_key_once(spark, tmp_path):
    lines = log_file(['{"ts": 1, "ts": 2}', '{"ts": "3", "new": [1]}', "{}", "[]"])
    drift_df = audits.json_key_drift(spark, data_folder(tmp_path, lines=lines))
    expected = [("ts", True, 1, 1, 0, 0, 1), ("new", False, 0, 0, 0, 1, 2)]
    assert_rows(drift_df.drop("feed", "first_delivered_at"), expected)
