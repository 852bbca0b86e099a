from salesloom.llm import cli
from salesloom.llm.pretokens import vocabulary_path
from tests.llm.made_up import generate_text


def test_chains_operators_through_parquet_tables(
    spark, documents, folder_with, tmp_path
):
    shared_text = generate_text(1, 12)
    docs_path = (
        folder_with(documents([(1, f"a{shared_text}"), (2, f"b{shared_text}")]))
        + "/documents.parquet"
    )
    deduped_path, packed_path, sequences_path = (
        str(tmp_path / name) for name in ("cut", "pieces", "sequences")
    )
    tokenizer_path = vocabulary_path("word_bpe_49k.json")
    cli.main(["remove_repeats", docs_path, deduped_path, "--window", "30"])
    cli.main(
        [
            "pack",
            deduped_path,
            packed_path,
            "--tokenizer-path",
            tokenizer_path,
            "--end-id",
            "2",
        ]
    )
    cli.main(["assemble", packed_path, sequences_path, "--pad-id", "0"])
    (sequence,) = spark.read.parquet(sequences_path).collect()
    assert sequence.n_tokens == 4 and sequence.ids[1::2] == [2, 2]


def test_archive_round_trip_preserves_record_count(spark, sample_folder, tmp_path):
    pages_path = f"{sample_folder}/pages.parquet"
    archives_path = tmp_path / "archives"
    cli.main(
        [
            "write_archives",
            pages_path,
            str(archives_path),
            "--records-per-archive",
            "100",
        ]
    )
    cli.main(["read_archives", str(archives_path), str(tmp_path / "records")])
    assert len(list(archives_path.glob("*.warc.gz"))) > 1
    records_df = spark.read.parquet(str(tmp_path / "records"))
    assert records_df.count() == spark.read.parquet(pages_path).count()
