"""Test that winnowing finds exactly the same matches as a brute-force n-gram comparison."""

import re
from itertools import groupby

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    conflicting_columns,
    documents,
    fold,
    table,
)
from tests.support import collect_by_key, collect_rows
from thumbtrace.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    measure_contamination,
)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text)))


def contaminated_positions(
    document: tuple[str, ...], item: tuple[str, ...]
) -> set[int]:
    width = min(len(item), 13)
    ngrams = {item[start : start + width] for start in range(len(item) - width + 1)}
    match_starts = (
        start
        for start in range(len(document) - width + 1)
        if document[start : start + width] in ngrams
    )
    return {start + offset for start in match_starts for offset in range(width)}


def make_benchmark_df(spark, items: list[str | None]):
    return table(spark, item_id=list(range(len(items))), text=items)


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_contamination_matches_brute_force(spark, vocabulary):
    gen = TextGenerator(vocabulary)
    items = [gen.text(length, vocabulary) for length in (*range(3, 16), 30, 30, 60)]
    items += [
        items[-1],
        "ONE",
        "é\u00a0中\u2028\U0001f642, İß",
        "again " * 20,
        None,
        "",
        "...",
    ]
    texts = [*EDGE_CASE_TEXTS, "É\u00a0中\u2028\U0001f642 İß"]
    for item in gen.choices(items[:17], k=150):
        excerpt = item.split()[gen.choice([0, 0, 1, 9]) :][
            : gen.choice([12, 13, 14, 99])
        ]
        context = gen.text(gen.choice([0, 3, 130]), vocabulary), gen.text(
            gen.choice([0, 130]), vocabulary
        )
        texts.append(
            f" {gen.choice([' ', '_', '!\n']).join(excerpt).upper()} ".join(context)
        )
    hits = [
        [contaminated_positions(document, words(item)) for item in items]
        for document in map(words, texts)
    ]
    input_dfs = documents(
        spark, texts, **conflicting_columns(len(texts), "n_hit")
    ), make_benchmark_df(spark, items)

    report = collect_by_key(
        measure_contamination(*input_dfs),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    passages = sorted(map(tuple, find_benchmark_passages(*input_dfs).collect()))

    expected_passages = []
    for doc_id, (text, hits_by_item) in enumerate(zip(texts, hits)):
        n_words = len(words(text))
        n_hit = len(set().union(*hits_by_item))
        matched_items = [item for item, hit in enumerate(hits_by_item) if hit]
        assert report.pop(doc_id) == (
            n_words,
            n_hit,
            matched_items,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for item in matched_items:
            for _, run in groupby(
                enumerate(sorted(hits_by_item[item])), lambda pair: pair[1] - pair[0]
            ):
                positions = [position for _, position in run]
                expected_passages.append(
                    (doc_id, item, positions[0], positions[-1] + 1)
                )
    assert not report and passages == expected_passages


def test_drops_at_five_percent_overlap_and_preserves_retained_rows(spark):
    gen = TextGenerator(3)
    item = gen.text(13)
    texts = [
        f"{item} {gen.text(247)}",
        f"{item} {gen.text(248)}",
        None,
        "twice",
        "twice",
        "no id",
    ]
    input_df = table(
        spark,
        doc_id=[0, 1, 2, 3, 3, None],
        text=texts,
        **conflicting_columns(6, "contaminated"),
    )
    clean_df = drop_contaminated(input_df, make_benchmark_df(spark, [item]))
    assert clean_df.columns == input_df.columns
    assert collect_by_key(clean_df, "doc_id", "text", "contaminated") == {
        n: (texts[n], "extra") for n in (1, 2, 3)
    }


def test_empty_inputs_have_no_matches_and_plan_has_no_python_udfs(spark, capsys):
    report_df = measure_contamination(
        documents(spark, ["some words"]), make_benchmark_df(spark, [])
    )
    assert collect_rows(report_df) == [
        {"doc_id": 0, "n_words": 2, "n_hit": 0, "item_ids": [], "contaminated": False}
    ]
    report_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert not measure_contamination(
        documents(spark, []), make_benchmark_df(spark, ["some words"])
    ).collect()
