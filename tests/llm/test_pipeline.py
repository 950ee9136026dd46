from collections import Counter

import pytest

import corpus_pipeline
from lowrank.llm import queries
from lowrank.llm.pieces import decode_pieces
from lowrank.sources.tables import write_table
from tests.llm.samples import TextGenerator, documents, read_table_rows, with_columns

MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)


def run_stages(spark, docs, output_dir):
    """Run the pipeline and return each stage's rows. Every stage except the last must preserve its input schema."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = write_table(stage(spark, docs, str(output_dir)), f"{output_dir}/{name}")
        assert docs.dtypes == input_dtypes or name == "sentencepiece"
        results[name] = docs.collect()
    return results


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    text_gen = TextGenerator(22)
    clean = {
        doc_id: text_gen.text(20_000 if doc_id == 9 else 150) for doc_id in range(300)
    }
    passage = text_gen.text(60)
    low_quality = {
        400: clean[0].upper(),
        401: clean[1].replace(" ", " | "),
        402: "too short",
        403: None,
        404: "",
    }
    duplicates = {500: clean[2], 501: text_gen.edited(clean[3], 1)}
    overlapping = {
        doc_id: f"{text_gen.text(100)} {passage} {text_gen.text(100)}"
        for doc_id in (600, 601)
    } | {602: passage}
    texts = clean | low_quality | duplicates | overlapping | {None: text_gen.text(150)}
    rows = [
        (doc_id, text, None, ["a", "b", None][i % 3])
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    docs = with_columns(
        documents(spark, [*rows, rows[4]]), "kept size rest carried block row ids"
    )
    docs = docs.selectExpr(
        "*", "timestamp'2024-05-06 07:08:09' AS seen", "map(1, 2) AS scores"
    )
    results = run_stages(spark, docs, tmp_path)

    def count_ids(stage):
        return Counter(row.doc_id for row in results[stage])

    assert count_ids("quality_rules") == Counter(
        [*clean, 4, *duplicates, *overlapping, None]
    )
    assert count_ids("jaccard_join") == Counter([*clean, *overlapping, None])
    assert count_ids("suffix_array_dedup") == Counter([*clean, 600, 601, None])
    deduplicated = {row.doc_id: row for row in results["suffix_array_dedup"]}
    assert all(deduplicated[doc_id].text == text for doc_id, text in clean.items())
    for doc_id in (600, 601):
        assert (
            deduplicated[doc_id].n_chars
            == len(deduplicated[doc_id].text)
            == pytest.approx(len(texts[doc_id]) - len(passage), abs=10)
        )
    assert all(row == deduplicated[row.doc_id] for row in results["source_mix"])
    assert (
        len(count_ids("source_mix")) < len(deduplicated)
        and max(count_ids("source_mix").values()) == 2
    )
    assert count_ids("sentencepiece") == count_ids("source_mix")
    assert all(
        row.n_tokens and row.parity and row.round_trip
        for row in results["sentencepiece"]
    )


def test_empty_table(spark, tmp_path):
    assert not any(run_stages(spark, documents(spark, []), tmp_path).values())


def test_run_returns_token_ids_of_cleaned_texts(spark, tables):
    texts = dict(read_table_rows(tables, "documents", "doc_id", "text"))
    result = (
        corpus_pipeline.run(spark, tables)
        .withColumn("text", decode_pieces("ids", MODEL_FILE))
        .collect()
    )
    assert all(len(row.text) == row.n_chars <= len(texts[row.doc_id]) for row in result)
    assert (
        0.8 * len(result)
        < sum(row.text == texts[row.doc_id] for row in result)
        < len(result)
    )
    assert len({row.text for row in result}) == len({row.doc_id for row in result})
