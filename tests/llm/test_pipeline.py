"""The pipeline's stages on a small table with nulls, copies and columns whose names the operators use themselves.

All texts, addresses and numbers are made up for the test.
"""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tabletree.llm import personal_data, sharding

SCHEMA = "doc_id long, text string, lang string, row_key string, added int, bucket string, first_slot int"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(12)
    known = [["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(300)] for letters in ("abcdefg", "hijklmn")]
    texts = [" ".join(draw.choices(known[i % 2], k=60)) for i in range(40)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100, texts[0].upper(), "a"), (101, texts[1] + " " + known[1][0], "b"), (102, texts[2], None), (2, texts[2], "a"), (2, texts[2], "a")]
    rows += [(103, None, "a"), (104, "12 34", "a"), (None, texts[3], "b"), (105, texts[4] + " me@example.org " + texts[6], "a")]
    return spark.createDataFrame([(*r, f"k{n}", n, "b", 7) for n, r in enumerate(rows)], SCHEMA).repartition(2)


def test_each_stage_keeps_what_it_should(spark, docs):
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language_id"](spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {103, 104}
    single = stages["exact_dedup"](spark, docs, "")
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and len(ids) == len({*ids})
    assert {*ids} == {*range(1, 40), 100, 101, 102, 103, 104, 105} - {2}
    near = stages["near_dedup"](spark, docs, "")
    ids = sorted(r.doc_id for r in near.collect() if r.doc_id is not None)
    assert near.columns == docs.columns and {1, 101} & {*ids} == {1} and {0, 100} & {*ids} == {0} and {103, 104} <= {*ids}
    masked = stages["personal_data"](spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert "<EMAIL>" in masked.where("doc_id = 105").first().text and masked.where("doc_id = 103").first().text is None
    packed = stages["packing"](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_python_steps_get_few_rows_at_a_time(spark, docs, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    counted = spark.range(0, 5000, 1, 1).mapInArrow(count_rows, "n long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr(corpus_pipeline.packing, "pack_documents", lambda *_: counted)
    monkeypatch.setattr(corpus_pipeline.personal_data, "mask_personal_data", lambda *_: counted)
    for stage in (corpus_pipeline.pack, corpus_pipeline.mask_personal_data):
        sizes = [r.n for r in stage(spark, docs, "").collect()]
        assert sum(sizes) == 5000 and max(sizes) <= 1024
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_empty_and_unlabelled_tables(spark, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs.limit(0), "").count() == 0
    if name == "language_id":
        assert stage(spark, docs.withColumn("lang", docs.lang.substr(5, 1)).replace("", None, "lang"), "").count() == docs.count()


def test_shards_keep_all_columns(docs, scratch):
    written = sharding.write_shards(docs, f"{scratch}/shards", 3)
    assert {*docs.columns} < {*written.columns}
    assert {(r.row_key, r.bucket, r.first_slot) for r in written.collect()} == {(r.row_key, "b", 7) for r in docs.collect()}


def test_addresses_with_leading_zeros():
    assert personal_data.find_patterns("0" * 60 + "1.2.3.4")[0][0] == "ip"
    assert not any(kind == "ip" for kind, *_ in personal_data.find_patterns("1" * 60 + ".2.3.4"))
