"""Test the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    VERY_LONG_TEXT,
    reference_token_ids,
    generate_text,
    unpacked,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_sorted_tuples
from volspark.runtime import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = create_small_dataframe(spark, tables.get(name, []), schema)
        with_conflicting_columns(df).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(30, 5000)
    texts = {n: generate_text(200, n, ("north", "south")[n % 2]) for n in range(60)}
    texts |= {
        n: "!! $$$ ".join(generate_words(200, n)).upper() for n in range(60, 90, 2)
    }
    texts |= {100: None, 102: "", 104: "12 34", 106: generate_text(200, 0, "east")}
    texts |= {
        110: texts[0],
        112: texts[2] + " Ka.",
        120: f"{generate_text(200, 120)} {benchmark_text}",
    }
    texts |= {130: VERY_LONG_TEXT}
    declared_langs = {n: ("north", "south")[n % 2] for n in range(4, 90)}
    rows = [(n, text, declared_langs.get(n), None, None) for n, text in texts.items()]
    labels = [(n, int(n < 60), None) for n in range(10, 84)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    input_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    removed_by_stage = [{100, 102, 104, 106}, set(range(60, 90)), {110, 112}, {120}]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/out/{name}.parquet"),
            remaining_ids - removed_ids,
        )
        assert stage_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids, name
    assert collect_sorted_tuples(stage_df, "doc_id", "lang", "score") == [
        (n, ("north", "south")[n % 2], "clash") for n in sorted(remaining_ids)
    ]
    packed = [
        token
        for *_, ids in collect_sorted_tuples(pieces_df, "doc_id", "piece", "ids")
        for token in unpacked(ids)
    ]
    expected = reference_token_ids(
        "word_bpe_49k.json", (texts[n] for n in sorted(remaining_ids)), 1
    )
    assert packed == [token for ids in expected for token in ids]


@pytest.mark.parametrize("count", [0, 1])
def test_runs_without_languages_labels_or_benchmark_items(spark, tmp_path, count):
    rows = [
        (None, "Some words.", None, None, None),
        (None, None, None, None, None),
    ] * count
    data_dir = write_input_tables(spark, tmp_path, documents=rows)
    assert corpus_pipeline.run(spark, data_dir).count() == count


def test_resume_skips_completed_stages(spark, tmp_path, monkeypatch):
    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: docs.where(condition)

    def run_pipeline(first_filter: str, second_filter: str, resume: bool):
        stages = [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out", resume)

    data_dir = write_input_tables(
        spark, tmp_path, documents=[(n, "", None, None, None) for n in range(4)]
    )
    failing_filter = "assert_true(doc_id < 3, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", failing_filter, resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("true", "true", resume=False)
    assert collect_sorted_tuples(
        run_pipeline(failing_filter, "doc_id != 2", resume=True), "doc_id"
    ) == [(1,), (3,)]
