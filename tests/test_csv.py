"""Reading and writing folders of CSV files. The damaged lines are made up for the tests."""

import csv
import gzip
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from swipelake.functions.csv_cells import split_cells
from swipelake.plans import ingest
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.sources import csv_files
from swipelake.sources.archive import read_feed
from swipelake.sources.tables import bronze_table
from swipelake.workspace import observe
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.samples import make_df, make_raw_df, make_transaction

HEADER = ",".join(TRANSACTION_SCHEMA.names)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def line(transaction_id, amount="10.0"):
    return f"{transaction_id},C1,U1,Corner Shop,{amount},USD,US,POS,2024-03-01T10:00:00Z,0,0.0"


def ids(df):
    return sorted(row["transaction_id"] for row in collect_dicts(df))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é$', max_size=5), min_size=2, max_size=6), min_size=20
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = make_df(
        spark,
        "line string",
        [(csv_line,) for csv_line in buffer.getvalue().splitlines()],
    )
    assert [
        cells for (cells,) in collect_rows(lines_df.select(split_cells(col("line"))))
    ] == rows


def test_split_cells_handles_large_quoted_field(spark):
    lines_df = make_df(spark, "line string", [('a,"' + 'x"",' * 50_000 + '",b',)])
    assert collect_rows(lines_df.select(split_cells(col("line")))) == [
        (["a", 'x",' * 50_000, "b"],)
    ]


def test_ingests_only_files_starting_with_expected_header(spark, configured, tmp_path):
    landing = tmp_path / "landing"
    (landing / "march").mkdir(parents=True)
    (landing / "march" / "windows.csv").write_bytes(
        f"{HEADER}\r\n{line('crlf')}\r\n".encode()
    )
    (landing / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{line('gzip')}".encode())
    )
    (landing / "long.csv").write_text(
        "\n".join([HEADER, *(line(n) for n in range(40))])
    )
    (landing / "empty.csv").write_text("")
    (landing / "late header.csv").write_text(
        "\n".join([line("early"), *[HEADER, line("x")] * 20])
    )
    (landing / "swapped.csv").write_text(
        f"card_id,transaction_id{HEADER[22:]}\n{line('swapped')}"
    )

    with configured(SMALL_SPLITS_CONF):
        for _ in range(2):
            result = ingest.ingest_csv(spark, str(landing), str(tmp_path / "bronze"))
    assert ids(result.bronze.read()) == sorted(["crlf", "gzip", *map(str, range(40))])
    assert (result.rows, result.refused_count) == (42, 2)
    rejected_files = {
        row["file_name"] for row in collect_dicts(result.refused_files.read())
    }
    assert rejected_files == {"late header.csv", "swapped.csv"}


def test_file_arriving_after_header_validation_is_not_ingested(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "checked.csv").write_text(f"{HEADER}\n{line('checked')}")
    original_odd_headers = csv_files.odd_headers

    def validate_then_add_file(*args):
        invalid_headers_df = original_odd_headers(*args)
        (landing / "no header.csv").write_text(line("unchecked"))
        return invalid_headers_df

    monkeypatch.setattr(csv_files, "odd_headers", validate_then_add_file)
    result = ingest.ingest_csv(spark, str(landing), str(tmp_path / "bronze"))
    assert ids(result.bronze.read()) == ["checked"]


def test_header_validation_reads_one_line_per_file(
    spark, configured, tmp_path, monkeypatch
):
    for name in "abc":
        (tmp_path / name).write_text("\n".join([HEADER, *map(line, range(1000))]))
    observations = []

    def observe_with_line_count(df, **metrics):
        observed_df, observation = observe(df, lines=count("*"), **metrics)
        observations.append(observation)
        return observed_df, observation

    monkeypatch.setattr(csv_files, "observe", observe_with_line_count)
    with configured(SMALL_SPLITS_CONF):
        assert csv_files.odd_headers(spark, str(tmp_path)).isEmpty()
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "700"
    assert [observation.get["lines"] for observation in observations] == [3]


def test_columns_map_to_first_exact_header_match(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(
        'amount,"card_id",note,event_time_utc,amount,transaction_id\n1.5,C9,"x,y",2024-03-01,99,T9'
    )
    (landing / "b.csv").write_text(
        "transaction_id,card_id,Amount,event_time_utc\nT,C,1,2024-03-01"
    )
    result = ingest.ingest_csv_by_header(spark, str(landing), str(tmp_path / "bronze"))
    columns = ["file_name", "transaction_id", "card_id", "amount", "merchant"]
    bronze_df = result.bronze.read().select(*columns)
    assert collect_rows(bronze_df) == [("a.csv", "T9", "C9", 1.5, None)]
    assert collect_rows(result.refused_files.read().select("file_name")) == [("b.csv",)]


def test_quarantine_preserves_line_numbers_across_splits(spark, configured, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    csv_lines = [HEADER, *(line(n, "?" if n % 7 == 0 else "1") for n in range(2, 60))]
    (landing / "long.csv").write_text("\n".join(csv_lines))
    with configured(SMALL_SPLITS_CONF):
        lines_df = csv_files.read_numbered_lines(spark, str(landing))
    assert sorted(collect_rows(lines_df.select("line_no", "line_text"))) == list(
        enumerate(csv_lines, start=1)
    )

    quarantine = ingest.ingest_with_quarantine(
        lines_df, str(tmp_path / "b"), str(tmp_path / "q")
    )
    rejected = sorted(collect_rows(quarantine.read().select("line_no", "reason")))
    assert rejected == [(n, "BAD_AMOUNT") for n in range(7, 60, 7)]


def test_ingestion_methods_agree_on_standard_files(spark, awkward_archive, tmp_path):
    lines_df = read_feed(spark, awkward_archive, "raw_csv_lines")
    landing = str(tmp_path / "landing")
    csv_files.restore_files(lines_df, landing, lines_per_piece=7)
    assert len(list((tmp_path / "landing").glob("piece=*-big.csv/*.txt"))) == 32
    csv_result = ingest.ingest_csv(spark, landing, str(tmp_path / "from_files"))

    quarantine = ingest.ingest_with_quarantine(
        lines_df, str(tmp_path / "b"), str(tmp_path / "q")
    )
    assert_same_rows(
        bronze_table(spark, str(tmp_path / "b")).read(), csv_result.bronze.read()
    )
    header_count = lines_df.filter(
        (col("line_no") == 1) & (col("line_text") == HEADER)
    ).count()
    non_empty_count = lines_df.filter(col("line_text") != "").count()
    assert header_count + csv_result.rows + quarantine.read().count() == non_empty_count


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " a ",
        "\t",
        '"',
        '""',
        'a\\"',
        "\\",
        ",",
        "#x",
        "é’",
        "null",
    ]
    amounts = [0.1 + 0.2, 1e-300, 1e21, -0.0, float("inf"), 123456789.12]
    rows = [make_transaction(text, merchant=text) for text in texts]
    rows += [make_transaction(amount=amount) for amount in amounts] + [{}]
    source_df = make_raw_df(spark, rows).select(*TRANSACTION_SCHEMA.names)
    assert csv_files.export_transactions(source_df, str(tmp_path)) == (len(rows), 3)
    exported_rows = collect_rows(csv_files.read_export(spark, str(tmp_path)))
    assert sorted(map(repr, exported_rows)) == sorted(
        map(repr, collect_rows(source_df))
    )


def test_exported_csv_can_be_ingested_into_bronze(spark, tmp_path):
    rows = [make_transaction(f"T{n}", merchant='Quote "Bar", Ltd.') for n in range(20)]
    csv_files.export_transactions(make_raw_df(spark, rows), str(tmp_path / "csv"))
    result = ingest.ingest_csv(spark, str(tmp_path / "csv"), str(tmp_path / "bronze"))
    columns = TRANSACTION_SCHEMA.names
    assert_same_rows(
        result.bronze.read().select(*columns), make_raw_df(spark, rows).select(*columns)
    )


def test_export_preserves_existing_files(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text(f"{HEADER}\n{line('earlier')}\n")
    csv_files.export_transactions(
        make_raw_df(spark, [make_transaction("later")]), str(tmp_path)
    )
    assert ids(csv_files.read_export(spark, str(tmp_path))) == ["earlier", "later"]
