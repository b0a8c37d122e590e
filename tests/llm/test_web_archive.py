import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.external_merge import (
    BLOCK_SCHEMA,
    loser_tree_merge,
    merge_runs,
    build_run_blocks,
)
from tallyworks.llm.warc_records import (
    Capture,
    build_page_record,
    parse_page_record,
    url_key,
)
from tallyworks.llm.web_archive import read_index, read_records, write_archive
from tests.llm.texts import bag, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.integers(-5, 50)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(iter(sorted(run)) for run in runs)) == sorted(
        sum(runs, [])
    )


def test_merge_runs_balances_partitions_despite_hot_key(spark):
    rng = random.Random(1)
    lines = [
        f"{'hot' if n % 3 == 0 else rng.randrange(10**6)} {n}" for n in range(9_000)
    ]
    runs = {
        "short": lines[:3],
        "low": sorted(lines[3:2_000])[:900],
        "high": sorted(lines[3:2_000])[900:],
    }
    runs |= {f"mixed {n}": lines[2_000 + n :: 5] for n in range(5)}
    blocks = [
        block for name, run in runs.items() for block in build_run_blocks(name, run)
    ]
    merged = sorted(merge_runs(spark.createDataFrame(blocks, BLOCK_SCHEMA)).collect())
    assert [row.line for row in merged] == sorted(lines)
    assert max(Counter(row.part for row in merged).values()) < 3_600


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("mailto:Nobody", "mailto:nobody"),
    ],
)
def test_url_key(url, key):
    assert url_key(url) == key


def test_rejects_corrupt_record():
    # Simulate corruption by altering the payload or truncating the record.
    record = gzip.decompress(
        build_page_record(
            Capture(1, "2020-01-01T00:00:00Z", "http://example.org/"), b"<p>intact"
        )
    )
    for corrupt_record, error_pattern in (
        (record.replace(b"intact", b"intakt"), "digest"),
        (record[:-5], "length"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            parse_page_record(gzip.compress(corrupt_record))


def test_round_trip_with_edge_case_pages(spark, tmp_path):
    fake_record = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    long_page = "<p>é🙂</p>" * 200_000
    expected = [
        (7, "http://example.org/b", "same", "revisit", -3),
        (-3, "http://example.org/a b\r\nX: é", "same", "response", None),
        (7, "http://example.org/b", "same", "revisit", -3),
        (None, "http://example.org/c", "same", "revisit", -3),
        (1, None, None, "response", None),
        (2, "", "", "revisit", 1),
        (3, "http://example.org/d", fake_record, "response", None),
        (3, "http://example.org/d", fake_record, "response", None),
        (None, None, long_page, "response", None),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame([row[:3] for row in expected], PAGES_SCHEMA),
        "date digest payload capture",
    )
    archive_dir = str(tmp_path / "run[1]")
    write_archive(pages_df, archive_dir, file_bytes=900)
    (tmp_path / "run[1]" / "warc" / "0000000-00000-999.warc.gz").write_bytes(
        b"left by a lost attempt"
    )
    records_df = read_records(read_index(spark, archive_dir), archive_dir)

    def build_expected_record(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            digest,
            payload if record_type == "response" else None,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert bag(records_df.select(*columns).collect()) == bag(
        build_expected_record(*row) for row in expected
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)


def test_index_is_sorted_by_url_key_and_date_and_files_are_standard_warc(
    spark, tmp_path
):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    url_templates = ("https://www.example.org/{}/", "http://EXAMPLE.org/{}#top")
    rows = [
        (
            n,
            url_templates[n % 2].format(n % 7),
            f"version {n % 50}",
            datetime(2020, 1, 1 + n * 11 % 28, tzinfo=UTC),
        )
        for n in range(400)
    ]
    archive_dir = tmp_path / "archive"
    write_archive(
        spark.createDataFrame(rows, f"{PAGES_SCHEMA}, fetched timestamp"),
        str(archive_dir),
        "fetched",
        file_bytes=30_000,
    )
    index = sorted(
        read_index(spark, str(archive_dir))
        .select("position", "url_key", "date", "page_id")
        .collect()
    )
    captures = sorted(
        (f"org,example)/{n % 7}", f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}", n)
        for n, _, _, fetched_at in rows
    )
    assert [tuple(row) for row in index] == [
        (position, *capture) for position, capture in enumerate(captures)
    ]

    lines = (
        b"".join(
            gzip.decompress(path.read_bytes())
            for path in (archive_dir / "warc").iterdir()
        )
        .decode()
        .split("\r\n")
    )
    assert (lines.count("WARC-Type: response"), lines.count("WARC-Type: revisit")) == (
        50,
        350,
    )
    assert lines.count("WARC-Type: warcinfo") > 3
    record_ids = {
        line.split()[1] for line in lines if line.startswith("WARC-Record-ID:")
    }
    referenced_ids = {
        line.split()[1] for line in lines if line.startswith("WARC-Refers-To:")
    }
    assert len(referenced_ids) == 50 and referenced_ids < record_ids


def test_empty_input(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), archive_dir)
    assert read_records(read_index(spark, archive_dir), archive_dir).collect() == []
