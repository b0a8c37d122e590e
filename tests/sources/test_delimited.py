import csv
import random
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyworks.sources.delimited import (
    infer_schema,
    select_by_position,
    read_delimited,
    write_delimited,
)
from tallyworks.sources.schemas import INTEGER, TEXT, schema_of
from tests.support import largest_share

TEXT_SCHEMA = schema_of(id=INTEGER, score=INTEGER, remarks=TEXT)
NUMERIC_SCHEMA = schema_of(id=INTEGER, score=INTEGER, remarks=INTEGER)

# Synthetic remarks covering quoting, escaping, whitespace and encoding edge cases.
REMARKS = [
    " a ",
    " ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    'a\\"b',
    "x\\",
    "a\tb",
    "a\nb\n",
    "#x",
    "müde 😴",
    "NA ",
]
REMARKS += ["x" * 50_000]


@pytest.fixture(params=["whole files", "blocks"])
def read(request, configure):
    """Return the default reader, or one that treats every file as large, using 1 KB blocks and small Arrow batches."""
    if request.param == "whole files":
        return read_delimited
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1024",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    return partial(read_delimited, task_bytes=0)


@pytest.mark.parametrize("separator", [",", "\t"])
def test_text_round_trip(spark, tmp_path, read, separator):
    rows = [(i, i or None, text) for i, text in enumerate([*REMARKS, "", "NA", None])]
    write_delimited(
        spark.createDataFrame(rows, TEXT_SCHEMA), str(tmp_path / "export"), separator
    )
    assert infer_schema(spark, str(tmp_path / "export"), separator) == TEXT_SCHEMA
    imported_df = read(spark, str(tmp_path / "export"), TEXT_SCHEMA, separator)
    assert sorted(imported_df.collect()) == [
        (*row[:2], row[2] if row[2] in REMARKS else None) for row in rows
    ]


@pytest.mark.parametrize("schema", [TEXT_SCHEMA, NUMERIC_SCHEMA])
def test_reads_crlf_line_endings(spark, tmp_path, read, schema):
    (tmp_path / "export.csv").write_bytes(b"id,score,remarks\r\n1,NA,NA\r\n2,5,\r\n")
    assert read(spark, str(tmp_path / "export.csv"), schema).collect() == [
        (1, None, None),
        (2, 5, None),
    ]


@pytest.mark.parametrize("schema", [TEXT_SCHEMA, NUMERIC_SCHEMA])
@pytest.mark.parametrize(
    "contents",
    [
        "score,id,remarks\n1,2,3\n",
        "id,score,notes\n1,2,3\n",
        "id,score\n1,2\n",
        "id,score,remarks\n1,two,3\n",
    ],
    ids=[
        "swapped",
        "renamed in a column that is not kept",
        "too short",
        "not a number",
    ],
)
def test_rejects_schema_mismatch(spark, tmp_path, read, schema, contents):
    (tmp_path / "good.csv").write_text("id,score,remarks\n" + "1,2,3\n" * 10)
    (tmp_path / "other.csv").write_text(contents)
    with pytest.raises((PySparkException, Py4JJavaError)):
        select_by_position(read(spark, str(tmp_path), schema), 1, 2).collect()


def test_column_positions_are_one_based(spark):
    df = spark.createDataFrame([], "a int, `b.sum` int, c int")
    assert select_by_position(df, 2, 1).columns == ["b.sum", "a"]
    with pytest.raises(ValueError, match="between 1 and 3"):
        select_by_position(df, 0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, configure, line_end):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    # Generate remarks that resemble CSV records, plus one that spans several blocks.
    rng = random.Random(1)
    fragments = [
        "\n",
        "\n\n",
        '"',
        ",",
        "word",
        "\n7,8,decoy\n",
        '"\n"',
        "id,score,remarks",
    ]
    remarks = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1200)
    ]
    remarks[600] = "a line\n" * 900 + 'and a "quote"'
    rows = [(i, i % 7, text) for i, text in enumerate(remarks)]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([TEXT_SCHEMA.names, *rows])
    imported_df = read_delimited(spark, str(tmp_path), TEXT_SCHEMA, task_bytes=2048)
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    assert sorted(imported_df.collect()) == rows
    assert largest_share(imported_df) < 0.1


def test_rejects_large_file_with_unterminated_quote(spark, tmp_path):
    (tmp_path / "export.csv").write_text('id,score,remarks\n1,2,"cut off\n')
    with pytest.raises(ValueError, match="ends inside quotes"):
        read_delimited(spark, str(tmp_path), TEXT_SCHEMA, task_bytes=0)
