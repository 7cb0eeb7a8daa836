"""Tests for reading review CSV exports. All file contents are synthetic."""

import csv
import io
import random
import re
from unittest.mock import patch

import pytest

from shelfrank.jobs.maintenance import load_exports
from shelfrank.operators.reviews import clean_reviews, limit_reviews
from shelfrank.operators.splits import split_ratings
from shelfrank.plans.inputs import export_reviews_csv, raw_reviews
from shelfrank.plans.reviews import load_review_files, unusable_review_files
from shelfrank.sources import review_csv
from shelfrank.sources.tables import SCHEMAS, read_table
from shelfrank.sources.versions import read_replaced_table
from shelfrank.workspace import session_settings
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

FIELDS = list(review_csv.HEADER_NAMES.values())
HEADER = "UserId,ProductId,Score,Time\n"


def parse_with_python(files) -> list[tuple]:
    csv.field_size_limit(1 << 30)
    parsed = []
    for name, text in files:
        records = csv.DictReader(io.StringIO(text, newline=""))
        if set(review_csv.HEADER_NAMES) <= set(records.fieldnames or ()):
            parsed += [
                (name, *(record[h] or None for h in review_csv.HEADER_NAMES))
                for record in records
            ]
    return parsed


def test_csv_round_trip_preserves_ids(spark, odd_dir):
    actual_df = review_csv.read_reviews_csv(spark, export_reviews_csv(spark, odd_dir))
    expected_df = raw_reviews(spark, odd_dir).selectExpr(
        *(f"nullif({name}, '')" for name in FIELDS)
    )
    assert_same_rows(actual_df.select(*FIELDS), expected_df)


def test_columns_are_selected_by_name_and_read_as_strings(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_bytes(
        b'Time,Text,Score,UserId,ProductId\r\n1,"say ""hi"",\r\nbye\\",5,007,NA\r\n2,,4,""\r\n'
    )
    reviews_df = review_csv.read_reviews_csv(spark, str(path))
    assert collect_sorted_rows(reviews_df.select(*FIELDS)) == [
        ("007", "NA", "5", "1"),
        (None, None, "4", "2"),
    ]


def test_limit_follows_file_order_across_files(spark, tmp_path, any_splits):
    (tmp_path / "1.csv").write_text(HEADER + "z,p,5,1\ny,p,5,1\n")
    (tmp_path / "2.csv").write_text(HEADER + "x,p,5,1\n" + "a,p,5,1\n" * 50)
    limited_df = limit_reviews(review_csv.read_reviews_csv(spark, str(tmp_path)), 3)
    assert [row.user_id for row in limited_df.collect()] == ["z", "y", "x"]


def test_missing_file_or_column_raises_clear_error(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    with pytest.raises(FileNotFoundError):
        review_csv.read_reviews_csv(spark, str(path))
    path.write_text("UserId,ProductId,Time\nu,p,1\n")
    with pytest.raises(ValueError, match="lacks the columns Score"):
        review_csv.read_reviews_csv(spark, str(path))


def test_mismatched_headers_are_rejected_by_csv_reader_but_loaded_by_whole_file_reader(
    spark, tmp_path
):
    export_dir = tmp_path / "exports"
    report_path = str(tmp_path / "report")
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(HEADER + "u,p,5,1\n", encoding="utf-8-sig")
    (export_dir / "b.csv").write_text("ProductId,UserId,Score,Time\nq,v,4,2")
    with pytest.raises(Exception, match="header does not conform"):
        review_csv.read_reviews_csv(spark, str(export_dir)).collect()

    (export_dir / "c.csv").write_text("UserId,Time\nw,3\n")
    loaded_df = load_exports(
        review_csv.read_review_files(spark, str(export_dir)), report_path
    )
    assert collect_sorted_rows(loaded_df) == [
        ("a.csv", "u", "p", "5", "1"),
        ("b.csv", "v", "q", "4", "2"),
    ]
    assert collect_sorted_rows(read_replaced_table(spark, report_path)) == [
        ("c.csv", "ProductId,Score")
    ]


def test_whole_file_parsing_matches_csv_module(spark, shop_dir):
    files = read_table(spark, shop_dir, "review_files").collect()
    assert_same_rows(load_review_files(spark, shop_dir), parse_with_python(files))


def test_files_missing_required_columns_are_reported_as_unusable(spark, shop_dir):
    expected = []
    for name, text in read_table(spark, shop_dir, "review_files").collect():
        header = next(csv.reader(io.StringIO(text, newline="")), [])
        expected.append(
            (
                name,
                ",".join(
                    column for column in review_csv.HEADER_NAMES if column not in header
                ),
            )
        )
    assert_same_rows(
        unusable_review_files(spark, shop_dir), [row for row in expected if row[1]]
    )


def test_fuzzed_file_parsing_matches_csv_module(spark):
    rng = random.Random(0)
    values = [
        "",
        "a",
        " 007 ",
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        '\\"',
        '",\n"',
        "\N{GRAPES}",
        "UserId",
    ]
    files = [
        ("empty", ""),
        ("header", HEADER),
        ("long", HEADER + '"' + 'a""\n' * 50_000 + '",p,5,1'),
    ]
    for file_index in range(200):
        header = rng.sample(
            [*review_csv.HEADER_NAMES, "Id", "Te,\nxt"], rng.choice([5, 6, 6])
        )
        ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=ending,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerows(
            [
                header,
                *(
                    rng.choices(values, k=rng.randrange(9))
                    for _ in range(rng.randrange(8))
                ),
            ]
        )
        files.append(
            (str(file_index), buffer.getvalue().removesuffix(rng.choice(["", ending])))
        )
    parsed_df = review_csv.parse_review_files(
        table(spark, SCHEMAS["review_files"], files)
    )
    assert_same_rows(parsed_df, parse_with_python(files))


@pytest.fixture
def tiny_splits(spark):
    """Use 200-byte input splits and enough shuffle partitions to parallelize files of a few kilobytes."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.files.maxPartitionBytes": "200",
        },
    ):
        yield


@pytest.fixture(params=["whole", "cut"])
def any_splits(spark, request):
    """Run the test once with unsplit files and once with 7-byte input splits."""
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "7"} if request.param == "cut" else {},
    ):
        yield


def read_in_order(spark, path) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(
            review_csv.read_reviews_csv(spark, str(path)).collect(),
            key=lambda row: row[0],
        )
    ]


@pytest.mark.parametrize(
    "text",
    [
        "UserId,ProductId,Score,Time\r\nu,p,5,1\nv,p,4,2\n",
        "Time,ProductId,Score,UserId\n1,p,5,u\r\n2,p,4,v\r\n",
        'UserId,ProductId,Score,"Time"\r\n"a\r\nb",p,5,1\r\n\r\nc,p,5,"1\r"\r\nshort\r\n',
        HEADER + 'a"b,"c"d"e,5,1\n"x\n\n""\ny",12" pizza,5,1\nu,p,5,"never\nclosed',
    ],
    ids=["mixed_endings", "crlf_rows", "quoted_returns", "stray_quotes"],
)
def test_rows_match_csv_module_regardless_of_split_size(
    spark, tmp_path, any_splits, text
):
    (tmp_path / "reviews.csv").write_bytes(text.encode())
    assert read_in_order(spark, tmp_path) == [
        row[1:] for row in parse_with_python([("", text)])
    ]


def test_random_split_is_independent_of_directory_and_partitioning(
    spark, tmp_path, request
):
    def write_and_split_reviews(directory) -> list[tuple]:
        directory.mkdir()
        (directory / "reviews.csv").write_text(
            HEADER + "".join(f"u{i},p,5,1\n" for i in range(200))
        )
        reviews_df = review_csv.read_reviews_csv(spark, str(directory))
        return collect_sorted_rows(
            split_ratings(reviews_df, method="random").select("user_id", "split")
        )

    expected = write_and_split_reviews(tmp_path / "here")
    request.getfixturevalue("tiny_splits")
    assert write_and_split_reviews(tmp_path / "there") == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "breaks",
    [[], ["\n", "a\r\nb", '"\n\n"', "\nu,p,5,1\n" * 150]],
    ids=["flat", "multi_line"],
)
def test_large_file_is_read_in_parallel_and_preserves_record_order(
    spark, tmp_path, tiny_splits, ending, breaks
):
    rng, buffer = random.Random(0), io.StringIO()
    values = [
        "",
        "a",
        " 007 ",
        '"',
        '""',
        ",",
        "\\",
        "#",
        "\N{GRAPES}",
        "UserId",
    ] * 8 + breaks
    records = [
        ["x", *rng.choices(values, k=rng.randrange(2, 7))] if i % 50 else []
        for i in range(300)
    ]
    csv.writer(buffer, lineterminator=ending).writerows(
        [["Text", "Time", "UserId", "Score", "ProductId"], *records]
    )
    (tmp_path / "reviews.csv").write_bytes(buffer.getvalue().encode())

    assert read_in_order(spark, tmp_path) == [
        row[1:] for row in parse_with_python([("", buffer.getvalue())])
    ]
    assert len(review_csv.read_reviews_csv(spark, str(tmp_path)).inputFiles()) > 5


def test_quote_in_unquoted_field_does_not_consume_subsequent_records(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "reviews.csv").write_text(
        HEADER + 'u,12" pizza,5,1\n' + "v,p,4,2\n" * 600 + '"w\nx",p,3,3\n'
    )
    reviews_df = review_csv.read_reviews_csv(spark, str(tmp_path))
    assert collect_sorted_rows(reviews_df.groupBy("user_id").count()) == [
        ("u", 1),
        ("v", 600),
        ("w\nx", 1),
    ]
    assert len(reviews_df.inputFiles()) > 5


def test_mismatched_headers_are_rejected_in_large_files(spark, tmp_path, tiny_splits):
    (tmp_path / "a.csv").write_text(HEADER + '"u\nv",p,5,1\n' * 400)
    (tmp_path / "b.csv").write_text("ProductId,UserId,Score,Time\nq,v,4,2")
    with pytest.raises(Exception, match="header does not conform"):
        review_csv.read_reviews_csv(spark, str(tmp_path)).collect()


@pytest.fixture
def scans(spark):
    """Spy on ``mapInArrow`` to record each scan of the input files."""
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "mapInArrow", autospec=True, side_effect=dataframe_cls.mapInArrow
    ) as spy:
        yield spy


@pytest.mark.parametrize(
    "record",
    ['"u{}\nv ""w""\r\nx","p","5","1"\n', "u{},p,5,1\n", 'u{},12" pizza,5,1\n'],
    ids=["multi_line", "no_quotes", "stray_quotes"],
)
def test_files_are_scanned_once(spark, tmp_path, tiny_splits, scans, record):
    text = HEADER + "".join(record.format(i) for i in range(150))
    (tmp_path / "reviews.csv").write_bytes(text.encode())
    assert read_in_order(spark, tmp_path) == [
        row[1:] for row in parse_with_python([("", text)])
    ]
    assert scans.call_count == 1


def test_only_splits_with_wrong_initial_quote_state_are_reparsed(
    spark, tmp_path, tiny_splits, scans
):
    text = (
        HEADER
        + "u,p,5,1\n" * 200
        + '"'
        + "looks,like,4,2\n" * 40
        + '",p,3,3\n'
        + "v,p,5,1\n" * 200
    )
    (tmp_path / "100% of them.csv").write_text(text)
    assert read_in_order(spark, tmp_path) == [
        row[1:] for row in parse_with_python([("", text)])
    ]
    split_offsets_in_quoted_field = {1800, 2000, 2200}
    assert scans.call_count == 2
    assert {
        line.start for line in scans.call_args.args[0].collect()
    } == split_offsets_in_quoted_field


def test_rescan_uses_same_split_boundaries_when_derived_from_total_size(
    spark, tmp_path, scans
):
    files = [
        ("a.csv", HEADER + '"' + "x\n" * 900 + '",p,3,3\nv,p,5,1\n'),
        ("b.csv", HEADER + "u,p,5,1\n" * 500),
    ]
    for name, text in files:
        (tmp_path / name).write_text(text)
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "8",
        },
    ):
        assert read_in_order(spark, tmp_path) == [
            row[1:] for row in parse_with_python(files)
        ]
    assert scans.call_count == 2


def test_reassembling_fragments_prunes_complete_record_partition(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "reviews.csv").write_text(HEADER + '"u\nv\nw",p,5,1\n' * 100)
    plan = get_physical_plan(review_csv.read_reviews_csv(spark, str(tmp_path)))
    assert re.findall(r"PartitionFilters: \[[^]]*?(NOT )?is_piece#\d+\]", plan) == [
        "NOT ",
        "",
    ]


@pytest.mark.parametrize("lines_per_batch", ["2", "10000"])
def test_empty_and_duplicate_records_keep_their_record_numbers(
    spark, tmp_path, any_splits, lines_per_batch
):
    (tmp_path / "a.csv").write_text(
        HEADER + 'u,p,5,1\nu,p,5,1\n\n,,,\n"\n\n","",4\n' + "v,p,3,2\n" * 3
    )
    (tmp_path / "b.csv").write_text("\n" * 20 + HEADER + "w,p,2,3")
    (tmp_path / "c.csv").write_text(HEADER)
    file_a_rows = [
        *[("u", "p", "5", "1")] * 2,
        (None,) * 4,
        ("\n\n", None, "4", None),
        *[("v", "p", "3", "2")] * 3,
    ]
    expected = [
        *((("a.csv", i), *row) for i, row in enumerate(file_a_rows, 1)),
        (("b.csv", 1), "w", "p", "2", "3"),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch}
    ):
        assert (
            collect_sorted_rows(review_csv.read_reviews_csv(spark, str(tmp_path)))
            == expected
        )


def test_mismatched_headers_are_rejected_even_if_cleaning_would_drop_header_row(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "a.csv").write_text(HEADER + "u,p,5,1\n" * 100)
    (tmp_path / "b.csv").write_text("ProductId,UserId,Score,Time\nq,v,4,2")
    with pytest.raises(Exception, match="header does not conform"):
        clean_reviews(review_csv.read_reviews_csv(spark, str(tmp_path))).collect()
