from datetime import date

import pytest

from tallyworks.cli import build_parser, get_entry_points


def test_options_match_entry_point_signature():
    arguments = build_parser().parse_args(
        ["rep_leaderboards", "data", "--today", "2020-03-01", "--places", "3"]
    )
    assert (arguments.folder, arguments.today, arguments.places) == (
        "data",
        date(2020, 3, 1),
        3,
    )
    assert (
        build_parser().parse_args(["top_industries", "data", "--today", "today"]).today
        == date.today()
    )


def test_help_lists_every_entry_point():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_entry_points())


def test_rejects_invalid_date():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["top_industries", "data", "--today", "1/1/2018"])
