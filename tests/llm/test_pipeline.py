"""The corpus pipeline on small tables made up here: odd rows, clashing names, empty tables."""

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 9))) for _ in range(2000)]
#: Names that the stages give to columns of their own.
CLASHING = ("rejected_id", "kept_id", "cut_id", "cuts", "leak_id", "component_id", "fingerprint")


def prose(words):
    return " ".join(RANDOM.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item, passage, copied = prose(30), prose(70), prose(120)
    texts = {k: prose(80) for k in range(40)}
    texts |= {50: copied, 51: copied, 60: f"{prose(40)} {item} {prose(40)}"}
    texts |= {70: f"{passage} {prose(60)}", 71: f"{prose(60)} {passage}"}
    rows = [*texts.items(), (0, texts[0]), (80, None), (81, ""), (82, "short"), (None, prose(60))]
    names = ", ".join(f"{name} long" for name in CLASHING)
    spark.createDataFrame(
        [(key, text, len(text or ""), *[7] * len(CLASHING)) for key, text in rows],
        f"doc_id long, text string, n_chars long, {names}",
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept[name] = [r["doc_id"] for r in docs.collect()]
    clean = {*range(40), 50, 70, None}
    assert set(kept["quality rules"]) == clean | {51, 60, 71}
    assert kept["quality rules"].count(0) == 2
    assert set(kept["near-duplicates"]) == clean | {60, 71}
    assert set(kept["decontamination"]) == clean | {71}
    shorter = {r["doc_id"]: (len(r["text"].split()), r["n_chars"], len(r["text"])) for r in docs.collect()}
    assert shorter[71][0] == 60 and shorter[71][1] == shorter[71][2] and shorter[70][0] == 130
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == clean | {71}


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
