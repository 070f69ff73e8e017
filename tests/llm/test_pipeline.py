"""Tests for the corpus pipeline and behaviour shared by all document operators."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from clickrank.llm import plans
from clickrank.llm.__main__ import main
from clickrank.llm.decontamination import flag_contaminated
from clickrank.llm.licences import scan_licences
from clickrank.llm.personal_data import find_personal_data
from clickrank.llm.quality import judge_quality
from clickrank.llm.repeats import remove_duplicate_substrings
from clickrank.operators.hot_keys import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from clickrank.session import preferring
from clickrank.storage import materialize
from tests.llm.corpus import documents, replace_words, make_prose, table
from tests.support import rows

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LEAKED = make_prose("item", 30)
FOOTER = "Share this page with a friend"
CLEAN_TEXTS = {doc_id: make_prose(doc_id, 100) for doc_id in range(12)}
INPUT_RECORDS = [
    *((doc_id, f"{text}\n{FOOTER}") for doc_id, text in CLEAN_TEXTS.items()),
    (0, f"{CLEAN_TEXTS[0]}\n{FOOTER}"),
    (20, CLEAN_TEXTS[1]),
    (21, replace_words(CLEAN_TEXTS[2], 50)),
    (22, f"{make_prose(22, 50)} {LEAKED}"),
    (23, "$$$ " * 50),
    (24, ""),
    (None, None),
    *((30 + n, replace_words(CLEAN_TEXTS[3], 10 + n)) for n in range(15)),
]
EXPECTED_TEXTS = CLEAN_TEXTS | {0: f"{CLEAN_TEXTS[0]}\n{FOOTER}"}
CONFLICTING_COLUMNS = (
    "digest DIGEST_ dropped n_dropped_lines found finding number identity row size count block "
    "class_id original tile tokens line queue weight at unit a.b"
).split()


def write_tables(spark, data_dir, records, benchmark_items) -> str:
    docs = documents(spark, records).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, ITEM_SCHEMA, benchmark_items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), INPUT_RECORDS, [(1, LEAKED)]
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture
def crowded(spark, planted):
    """Return the test documents with extra columns that collide with internal column names."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return plans.read_table(spark, planted, "documents").select("*", *extra_columns)


def test_pipeline_outputs_exactly_the_clean_texts(spark, planted):
    mix = corpus_pipeline.run(spark, planted)
    expected = [(doc_id, text, len(text), 0) for doc_id, text in EXPECTED_TEXTS.items()]
    assert rows(mix, "doc_id", "text", "n_chars", "epoch") == expected


def test_stages_drop_expected_rows_and_preserve_columns_without_broadcasts(
    spark, planted, crowded
):
    large_scale_conf = {BROADCAST_BYTES_CONF: "-1", HOT_KEY_ROWS_CONF: "2"}
    docs, remaining_bad_ids = crowded, []
    with preferring(
        spark, large_scale_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == crowded.dtypes
            docs = materialize(stage(spark, docs, planted))
            remaining_bad_ids.append(
                [doc_id for (doc_id,) in rows(docs, "doc_id") if doc_id >= 20]
            )
    assert remaining_bad_ids == [
        [20, 21, 22, *range(30, 45)],
        [20, 21, 22],
        [22],
        [],
        [],
    ]
    assert rows(docs, "doc_id", "text", *CONFLICTING_COLUMNS) == [
        (*doc, *CONFLICTING_COLUMNS) for doc in EXPECTED_TEXTS.items()
    ]


def test_operators_overwrite_output_columns_and_preserve_others(
    spark, planted, crowded
):
    benchmark = plans.read_table(spark, planted, "benchmark")
    operators = {
        "kept": judge_quality,
        "spans": find_personal_data,
        "licences": scan_licences,
        "leaks": lambda docs: flag_contaminated(docs, benchmark),
    }
    for output_column, operator in operators.items():
        result = operator(crowded.withColumn(output_column, lit("old")))
        assert (
            result.columns.count(output_column) == 1
            and dict(result.dtypes)[output_column] != "string"
        )
        assert rows(result, *CONFLICTING_COLUMNS) == [tuple(CONFLICTING_COLUMNS)] * len(
            INPUT_RECORDS
        )
    assert remove_duplicate_substrings(crowded).count() == len(INPUT_RECORDS)


@pytest.mark.parametrize(
    "plan",
    [
        plans.quality_verdicts,
        plans.texts_without_boilerplate,
        plans.benchmark_leaks,
        plans.source_mix,
        plans.duplicate_classes,
        plans.repeated_bytes,
        plans.personal_data_spans,
        plans.document_licences,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, plan):
    assert rows(plan(spark, empty)) == []


def test_cli_writes_plan_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "output")
    main(["formatted_conversations", "--data", data_dir, "--output", output_dir])
    input_ids = (
        plans.read_table(spark, data_dir, "conversations").select("conv_id").distinct()
    )
    assert rows(spark.read.parquet(output_dir), "conv_id") == rows(input_ids)
