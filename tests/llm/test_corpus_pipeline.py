"""End-to-end pipeline tests: each stage applies its filtering, and clean documents pass through unchanged."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def write_corpus(spark, corpus_dir, rows: list[tuple], label_rows: list[tuple]) -> str:
    docs_df = make_documents_df(spark, rows, ", lang string").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    clean = {n: generate_text(rng, 80) + "\n" for n in range(150)} | {
        None: generate_text(rng, 20_000)
    }
    # "grubwuzzle" is a synthetic toxic word.
    toxic = {
        n: f"{generate_text(rng, 40)} grubwuzzle {generate_text(rng, 40)}"
        for n in range(200, 250)
    }
    no_letters = {300: None, 301: "", 302: "12 34 !!"}
    duplicates = {400: clean[5].upper(), 401: clean[6]}
    unique_text = generate_text(rng, 200)
    texts = (
        clean
        | toxic
        | no_letters
        | duplicates
        | {500: " ".join([*split_words(clean[7])[:55], unique_text])}
    )
    rows = [(n, text, None if n == 9 else "aa") for n, text in texts.items()]
    label_rows = [(n, int(n in toxic)) for n in [*range(120), *range(200, 240)]]
    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [*rows, rows[0]], label_rows),
        str(tmp_path),
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "corpus_pipeline" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_ids = set(texts)
    for stage_df, dropped in zip(
        stage_dfs, [toxic, no_letters, duplicates, {}], strict=True
    ):
        remaining_ids -= set(dropped)
        assert (
            stage_df.schema
            == spark.read.parquet(str(tmp_path / "documents.parquet")).schema
        )
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    expected = [
        (n, text, len(text)) for n, text in (clean | {500: unique_text}).items()
    ]
    assert to_sorted_tuples(
        stage_dfs[-1].select("doc_id", "text", "n_chars")
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        pieces_df.filter("start = 0").select("doc_id")
    ) == to_sorted_tuples((n,) for n in remaining_ids)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
