"""Tests that the CLI writes complete output and reports corruption. The archive is synthetic and deliberately truncated."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import write_corpus
from tests.llm.test_archives import HTTP_HEADER, make_arc_records
from tests.support import rows_of
from tillhouse.llm.archives.warc import read_warc
from tillhouse.llm.cli import main


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    rows = [
        (n, text, None, None, None) for n, text in enumerate(["Same", "same", "other"])
    ]
    command = [
        "exact-copies",
        "--data",
        write_corpus(tmp_path, documents=rows),
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert rows_of(spark.read.parquet(command[-1]), "doc_id", "keep_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


def test_null_and_empty_texts_produce_one_sequence_of_eos_tokens(spark, tmp_path):
    rows = [(0, None, None, None, None), (1, "", None, None, None)]
    main(
        [
            "sequences",
            "--data",
            write_corpus(tmp_path, documents=rows),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    (sequence,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (sequence.ids, sequence.offsets) == (bytes(8), [0, 1])


def test_corrupt_archive_fails_conversion_after_writing_valid_records(
    spark, tmp_path, capsys
):
    (tmp_path / "arc").mkdir()
    records = make_arc_records(
        1,
        ("http://example.org/whole", HTTP_HEADER + b"whole"),
        ("http://example.org/cut", HTTP_HEADER + b"cut off"),
    )
    (tmp_path / "arc" / "cut.arc").write_bytes(b"".join(records)[:-5])
    with pytest.raises(SystemExit, match="in part"):
        main(
            [
                "arc-to-warc",
                "--data",
                str(tmp_path / "arc"),
                "--output",
                str(tmp_path / "warc"),
            ]
        )
    assert "cut.arc, record 1" in capsys.readouterr().out
    assert rows_of(read_warc(spark, str(tmp_path / "warc")), "payload") == [(b"whole",)]
