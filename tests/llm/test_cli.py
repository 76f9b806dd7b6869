from voltmart.llm import cli
from voltmart.llm.corpus import read_corpus_table


def test_job_writes_complete_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        ["chat_sequences", f"--data={sample_dir}", f"--out={tmp_path / 'sequences'}"]
    )
    output_df = spark.read.parquet(str(tmp_path / "sequences")).where(
        "size(input_ids) = size(loss_mask)"
    )
    assert (
        output_df.count()
        == read_corpus_table(spark, sample_dir, "conversations")
        .select("conv_id")
        .distinct()
        .count()
    )
