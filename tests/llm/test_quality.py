"""Quality counts are exact, and divergence filters keep prose and reject low-quality text."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from crowdsift.llm.jobs import quality_verdicts
from crowdsift.llm.quality import (
    BASE_COUNTS_SQL,
    assess_quality,
    jensen_shannon_distance,
    compute_language_baselines,
)
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_prose,
    table,
)
from tests.support import add_files, assert_rows_equal, collect_records, values

CLEAN_DOCS = [
    make_doc(i, generate_prose(i, 50 + 5 * i, lang), lang=lang)
    for i, lang in enumerate([*LANGUAGES] * 15)
]


def assert_counts_match_sql(results, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        expected = connection.sql(BASE_COUNTS_SQL).to_arrow_table()
    assert_rows_equal(results.select(expected.column_names), expected)


def test_counts_at_base_rule_thresholds(spark, tmp_path):
    def make_words(count):
        return " ".join(f"w{i}" for i in range(count))

    expected_by_text = {
        "a b c x a b c\na b c\n#é| \n\na b c": (14, 16, 2, 1, 12, True),
        make_words(49): (49, 137, 0, 0, 0, True),
        make_words(50): (50, 140, 0, 0, 0, False),
        f"{make_words(75)} {make_words(25)}": (100, 280, 0, 0, 50, False),
        f"{make_words(74)} {make_words(25)}": (99, 277, 0, 0, 50, True),
    }
    docs = table([*expected_by_text, *EDGE_CASE_TEXTS, generate_prose("long", 30_000)])
    results = quality_verdicts(spark, add_files(tmp_path, documents=docs)).toArrow()
    assert_counts_match_sql(results, docs)
    actual = results.sort_by("doc_id").to_pylist()[: len(expected_by_text)]
    assert [tuple(row.values())[1:7] for row in actual] == list(
        expected_by_text.values()
    )


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_dir):
    results = quality_verdicts(spark, sample_dir).toArrow()
    assert_counts_match_sql(results, pq.read_table(f"{sample_dir}/documents.parquet"))
    labelled = results.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id"
    ).to_pandas()
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99


@pytest.mark.parametrize(
    ("counts", "shares", "distance"),
    [
        ([3, 1], [0.75, 0.25], 0),
        ([5, 0], [0.0, 1.0], 1),
        ([2, 0, 0], [0.5, 0.5, 0.0], 0.5579230),
        ([0, 0], [0.5, 0.5], None),
    ],
)
def test_jensen_shannon_distance(spark, counts, shares, distance):
    (actual,) = (
        spark.range(1).select(jensen_shannon_distance(lit(counts), lit(shares))).first()
    )
    assert actual == pytest.approx(distance)


def test_rejects_low_quality_text_and_keeps_prose(spark):
    # The invalid texts are deliberately corrupted. The phone and account numbers are fake.
    words = generate_prose("spoiled", 600).split()
    invalid_rows = [
        make_doc(100, " ".join(f"{word}$$$" for word in words)),
        make_doc(101, " | ".join(dict.fromkeys(words)), lang=None),
        make_doc(102, " ".join(words).upper()),
        make_doc(103, " ".join(str(number**2) for number in range(300))),
        make_doc(104, " ".join(word for word in words if len(word) > 5)),
        make_doc(105, generate_prose("mislabelled", 600, "de")),
    ]
    valid_rows = [
        make_doc(
            200, f"{generate_prose('short', 50)} +0 (000) 555-0100 0000111122223333"
        ),
        make_doc(201, generate_prose("unlabelled", 300, "es"), lang=None),
        make_doc(202, generate_prose("rare language", 300, "ru"), lang="xx"),
    ]
    results = collect_records(
        assess_quality(documents(spark, CLEAN_DOCS + invalid_rows + valid_rows))
    )
    assert not any(row["base_failed"] for row in results)
    assert sorted(row["doc_id"] for row in results if not row["kept"]) == list(
        range(100, 106)
    )
    assert {row["doc_id"] for row in results if row["word_distance"] is None} == {
        101,
        201,
        202,
    }


def test_baselines_from_trusted_corpus_apply_to_another_corpus(spark):
    baselines_df = compute_language_baselines(
        documents(spark, CLEAN_DOCS), common_words=8
    )
    (common_words,) = values(baselines_df.where("lang = 'de'"), "words")
    assert sorted(common_words) == sorted(LANGUAGES["de"][0].split())
    uppercase_docs = documents(
        spark, [generate_prose(i, 200).upper() for i in range(12)]
    )
    assert values(assess_quality(uppercase_docs, baselines_df), "kept") == [False] * 12


def test_common_words_include_long_words(spark):
    texts = [
        generate_prose(i, 300, "de").replace(" und ", " beziehungsweise ")
        for i in range(12)
    ]
    baselines_df = compute_language_baselines(documents(spark, texts), common_words=8)
    (baseline,) = collect_records(baselines_df.where("lang IS NOT NULL"))
    words = " ".join(texts).split()
    assert "beziehungsweise" in baseline["words"]
    frequencies = [words.count(word) / len(words) for word in baseline["words"]]
    assert baseline["word_shares"] == pytest.approx(
        [*frequencies, 1 - sum(frequencies)]
    )
