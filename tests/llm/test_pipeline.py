"""Integration tests that run each pipeline stage on the previous stage's output."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import rows
from trastienda.llm.tasks import staged
from trastienda.operators.frames import create_small_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(500, 30)
FOOTER = generate_text(501, 9)


def write_tables(spark, output_dir: Path, docs: list[tuple], item: str = ITEM) -> str:
    doc_rows = [(n, text, None, f"source{n % 3}", None) for n, text in docs]
    create_small_df(spark, doc_rows, DOCS_SCHEMA).write.parquet(
        str(output_dir / "documents.parquet")
    )
    items_df = create_small_df(spark, [(1, item)], "item_id long, text string")
    items_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    clean = [(n, f"{generate_text(n, 150)}\n{FOOTER}") for n in range(1, 60)]
    # Inject synthetic spam, a reformatted duplicate and a benchmark leak.
    spam = [(n, "$$$ ".join(generate_text(n, 100).split())) for n in range(100, 106)]
    injected = [
        (200, generate_text(7, 150).replace(". ", ".\n")),
        (201, f"{generate_text(201, 99)} {ITEM}"),
    ]
    sf_dir = write_tables(
        spark, tmp_path, [*clean, *spam, *injected, *edge_case_rows()[:4]]
    )

    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts, dropped_ids = dict(rows(docs_df, "doc_id", "text")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = staged(stage(spark, docs_df, sf_dir))
        input_texts = texts
        texts = dict(rows(docs_df, "doc_id", "text"))
        dropped_ids[name] = sorted(input_texts.keys() - texts.keys())
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids == {
        "quality_classifier": [*range(100, 106), 900, 901, 902],
        "line_dedup": [],
        "simhash_near_dedup": [200],
        "benchmark_decontamination": [201],
    }
    assert [n for n, text in texts.items() if FOOTER in text] == [1]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    total_words = (
        corpus_pipeline.mix_sources(spark, docs_df, sf_dir)
        .groupBy()
        .sum("n_words")
        .first()[0]
    )
    assert (
        abs(total_words - 1.5 * sum(len(text.split()) for text in texts.values())) <= 2
    )


def test_detects_partial_leak_after_line_dedup(spark, tmp_path):
    # Both documents contain the same synthetic item, so its middle line is removed from the second.
    item = "\n".join(generate_text(seed, 15) for seed in (510, 511, 512))
    contaminated = [
        (n, f"{generate_text(n, 40)} {item} {generate_text(n + 10, 40)}")
        for n in (1, 2)
    ]
    sf_dir = write_tables(
        spark, tmp_path, [*contaminated, (3, generate_text(3, 90))], item
    )
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    deduped_df = staged(corpus_pipeline.deduplicate_lines(spark, docs_df, sf_dir))
    assert [n for n, text in rows(deduped_df, "doc_id", "text") if item in text] == [1]
    assert rows(corpus_pipeline.decontaminate(spark, deduped_df, sf_dir), "doc_id") == [
        (3,)
    ]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
