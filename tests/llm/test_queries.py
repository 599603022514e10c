"""Tests for the corpus queries against their reference SQL, and for the pipeline on synthetic cases."""

import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm import queries, queries_sql
from loanloom.sources.readers import read_table
from loanloom.staging import store
from tests.conftest import CODEGEN_SETTINGS
from tests.support import assert_same_rows, run_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "benchmark_contamination",
        "archived_pages",
        "embedding_codes",
    ],
)
def test_query_matches_reference_sql(spark, small_tables, setting, name):
    for key, value in CODEGEN_SETTINGS.items():
        setting(key, value)
    columns, expected = run_sql(
        getattr(queries_sql, f"{name.upper()}_SQL"), small_tables
    )
    result_df = getattr(queries, name)(spark, small_tables)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def test_each_stage_affects_only_targeted_documents(spark, tables):
    # Synthetic prose, spam and PII.
    rng = random.Random(1)
    texts = {
        n: " ".join(f"w{rng.randrange(500)}x" for _ in range(80)) for n in range(60)
    }
    texts |= {n: f"buy{n}$$$ " * 40 for n in range(60, 80)}
    texts |= {
        80: texts[1],
        81: texts[2] + " more",
        82: None,
        83: "",
        4: texts[4] + " jo@example.org",
    }
    texts |= {
        84: " ".join(f"w{rng.randrange(500)}x" for _ in range(30_000)),
        None: texts[6],
    }
    rows = [
        (n, text, None, "web", len(text or ""), "clash", 1, 2)
        for n, text in texts.items()
    ]
    data_dir = tables(
        documents=(
            [*rows, rows[5]],
            f"{DOCUMENT_SCHEMA}, mentions string, _key0 int, _salt int",
        ),
        labels=(
            [(n, int(n < 60), 0) for n in range(75)] + [(n, 1, 0) for n in (82, 83)],
            LABEL_SCHEMA,
        ),
        benchmark=(
            [(1, " ".join(texts[3].split()[20:32]))],
            "item_id long, text string",
        ),
    )

    docs_df, remaining_ids = read_table(spark, data_dir, "documents"), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [80, 81], [3], []]
    ):
        output_df = store(stage(spark, docs_df, data_dir), "test")
        remaining_ids -= set(dropped_ids)
        assert (
            output_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in output_df.collect()} == remaining_ids
        )
        docs_df = output_df
    (changed_row,) = [row for row in docs_df.collect() if row.text != texts[row.doc_id]]
    assert changed_row.doc_id == 4 and re.fullmatch(
        r"\w\w@\w{7}\.org", changed_row.text.split()[-1]
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        remaining_ids
    )


def test_build_corpus_writes_cleaned_documents_and_token_sequences(
    spark, tables, tmp_path
):
    # The email address is synthetic.
    rows = [
        (1, "write to jo@example.org"),
        (2, "write to jo@example.org"),
        (3, "and something else"),
    ]
    data_dir = tables(
        documents=(rows, "doc_id long, text string"), labels=([], LABEL_SCHEMA)
    )
    corpus_pipeline.build_corpus(spark, data_dir, str(tmp_path))
    texts = dict(spark.read.parquet(f"{tmp_path}/documents").collect())
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    encode = Tokenizer.from_file(queries.word_tokenization().path).encode
    assert (
        sorted(texts) == sorted(sequence.doc_ids) == [1, 3]
        and "jo@example" not in texts[1]
    )
    assert sequence.ids == sum(
        (
            [*encode(texts[n], add_special_tokens=False).ids, 0]
            for n in sequence.doc_ids
        ),
        [],
    )


def test_rejects_non_integer_ids(spark, frame):
    with pytest.raises(TypeError, match="integers"):
        corpus_pipeline.keep_one_per_group(
            spark, frame([("a", "text")], "doc_id string, text string"), ""
        )


def test_pipeline_handles_empty_tables(spark, tables):
    result_df = corpus_pipeline.run(
        spark, tables(documents=([], DOCUMENT_SCHEMA), labels=([], LABEL_SCHEMA))
    )
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.collect() == []
