"""Test that each stage removes only the documents it targets. All texts and toxic terms are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, conflicting_columns, table
from tests.support import collect_by_key, collect_rows

TOXIC, COPY, NEAR_COPY, QUOTING, ONLY_QUOTING, CONTAMINATED = range(1000, 1006)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str | None]]:
    """Write the input tables and return their directory and the expected filtered texts by `doc_id`."""
    gen = TextGenerator(11)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = dict(enumerate([*(gen.text(200) for _ in range(100)), *EDGE_CASE_TEXTS]))
    benchmark_text = gen.text(30)
    unique_text = gen.text(150)
    passage = " ".join(clean[2].split()[:60])
    toxic = {
        doc_id: f"snarfle {gen.text(60)} grobnik snarfle"
        for doc_id in (*range(200, 230), TOXIC)
    }
    texts = (
        clean
        | toxic
        | {COPY: clean[0], NEAR_COPY: gen.edited(clean[1], 2), ONLY_QUOTING: passage}
    )
    texts |= {
        QUOTING: f"{passage} {unique_text}",
        CONTAMINATED: f"{gen.text(100)} {benchmark_text}",
    }
    ids = [*texts, 3, None]
    doc_texts = [*texts.values(), clean[3], "no id"]
    extra = conflicting_columns(
        len(ids), "score", "kept", "n_words", "n_removed", "length"
    )
    tables = {
        "documents": table(
            spark,
            doc_id=ids,
            text=doc_texts,
            n_chars=[len(text or "") for text in doc_texts],
            **extra,
        ),
        "labels": table(
            spark, doc_id=[*range(100), *range(200, 230)], toxic=[0] * 100 + [1] * 30
        ),
        "benchmark": table(spark, item_id=[1], text=[benchmark_text]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir), clean | {QUOTING: unique_text}


def test_each_stage_removes_only_targeted_documents(spark, scratch, planted):
    corpus_dir, expected = planted
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, removed = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, scratch.keep(stage(spark, docs, corpus_dir))
        removed[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs.select("doc_id"))
            .collect()
        }
        assert docs.dtypes == input_dtypes
    assert removed == {
        "toxicity": {*range(200, 230), TOXIC},
        "near_dedup": {COPY, NEAR_COPY, None},
        "substring_dedup": {ONLY_QUOTING},
        "decontamination": {CONTAMINATED},
    }
    assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
        n: (text, len(text or "")) for n, text in expected.items()
    }


def test_pipeline_packs_tokens_of_retained_documents(spark, planted, encode):
    corpus_dir, expected = planted
    tokens = {}
    for chunk in collect_rows(corpus_pipeline.run(spark, corpus_dir).orderBy("piece")):
        tokens.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    assert tokens == {doc_id: [*encode(text), 2] for doc_id, text in expected.items()}


def test_all_stages_handle_empty_input(spark, scratch, planted):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch.keep(stage(spark, docs, planted[0]))
    assert docs.isEmpty()
