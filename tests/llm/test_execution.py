"""Tests for how the corpus operators execute: column pruning, shuffles and temporary files."""

from functools import partial
from pathlib import Path

import pytest

from touchline.llm.files import OutputFolder, list_visible_files
from touchline.llm.licenses import scan_licenses
from touchline.llm.packing import pack_documents
from touchline.llm.repetition import repetition_coverage
from touchline.llm.segmentation import sample_segmentations
from touchline.llm.storage import materialize, workspace
from touchline.llm.tables import read_corpus_table
from touchline.sources.scratch import shared_folder


@pytest.mark.parametrize(
    "operator",
    [
        sample_segmentations,
        partial(pack_documents, end_id=0),
        repetition_coverage,
        scan_licenses,
    ],
)
def test_single_pass_operators_prune_columns_and_do_not_shuffle(
    spark, sample_data, capsys, operator
):
    operator(read_corpus_table(spark, sample_data, "documents")).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert ") Exchange" not in plan


def test_workspace_deletes_temp_tables_from_shared_folder_and_keeps_results(spark):
    with workspace(spark) as store:
        temp_df = store(spark.range(3))
        result = materialize(temp_df)
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file:"))
    assert (
        temp_file.is_relative_to(shared_folder(spark).removeprefix("file:"))
        and not temp_file.exists()
    )
    assert result.count() == 3


def test_uncommitted_files_are_hidden_from_readers(tmp_path):
    folder = OutputFolder(tmp_path.as_uri())
    for content in (b"half", b"whole"):
        temp_file, stream = folder.create_hidden()
        with stream:
            stream.write(content)
    folder.publish([temp_file], ["part"])
    assert [
        Path(file.path).read_bytes() for file in list_visible_files(str(tmp_path))
    ] == [b"whole"]
