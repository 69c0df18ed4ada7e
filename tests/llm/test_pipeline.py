"""The corpus pipeline stage by stage, on small rows with nulls, repeats and clashing names."""

import corpus_pipeline
import pytest

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key int, component_id string, common int"


@pytest.fixture
def docs(spark):
    def row(i, text, source="site"):
        return i, text, "en", source, len(text or ""), 1, "own", 2

    rows = [row(4, WORDS), row(2, WORDS.upper()), row(2, "quite another text under the same id"), row(2, WORDS)]
    rows += [row(None, "a text without an id that says one thing"), row(None, "no id here either but other words follow on")]
    rows += [row(7, None), row(8, ""), row(9, "x " * 50_000 + "end")]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 0, 2, 2, 7, 9]
    assert {(r.text_key, r.component_id, r.common) for r in found} == {(1, "own", 2)}
    assert sum((r.text or "").lower() == WORDS for r in found) == 1


def test_boilerplate_goes_and_all_documents_stay(spark, docs):
    shared = [(100 + i, f"shared line\nown {i}", "en", f"site {i}", 0, 1, "own", 2) for i in range(12)]
    found = corpus_pipeline.drop_boilerplate(spark, docs.union(spark.createDataFrame(shared, SCHEMA)), "")
    assert found.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars, r.text_key, r.common) for r in found.where("doc_id >= 100 or doc_id = 7").collect()}
    assert texts == {100 + i: (f"own {i}", len(f"own {i}"), 1, 2) for i in range(12)} | {7: (None, None, 1, 2)}
    assert found.count() == docs.count() + 12


def test_live_secrets_are_blotted_out(spark, docs):
    # Made-up credentials: the first has one owner, the second many.
    rows = [(50, "password=Zx81kQpLm72 and more", "en", "one", 0, 1, "own", 2)]
    rows += [(60 + i, "password=example12345", "en", f"site {i}", 0, 1, "own", 2) for i in range(4)]
    found = corpus_pipeline.redact_secrets(spark, docs.union(spark.createDataFrame(rows, SCHEMA)), "")
    texts = {r.doc_id: r.text for r in found.where("doc_id >= 50").collect()}
    assert texts == {50: "password=[secret] and more"} | {60 + i: "password=example12345" for i in range(4)}
    assert found.count() == docs.count() + 5


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, stage, small_dir):
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_stages_take_odd_rows(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
    packed = corpus_pipeline.pack(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
