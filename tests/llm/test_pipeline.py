import pyarrow as pa

import corpus_pipeline
from ledgerline.llm.queries import document_copies
from ledgerline.llm.tables import stored


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, docs):
    current = docs.selectExpr("doc_id", "text", "lang", "source", "length(text) AS n_chars", "size AS before")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, current, ""), "stage")
        assert after.columns == current.columns, name
        assert after.select("doc_id").distinct().join(current, "doc_id", "left_anti").count() == 0
        current = after
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, current, "").count() == current.count() > 0


def test_texts_in_languages_without_a_label_go(spark):
    # Invented vocabularies that stand for two labelled languages and one without a label.
    aa, bb, other = "the thing with that and of", "les eau que dans une ment", "zdrgwy kpolsk bjuzk wrzczy"
    rows = [(k, [aa, bb][k % 2], ["aa", "bb"][k % 2]) for k in range(20)] + [(20, other, None), (21, f"{aa} {aa} {bb} {bb}", "aa"), (22, bb, None)]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    langs = {r.doc_id: r.lang for r in kept.collect()}
    assert langs.keys() == {*range(20), 21, 22} and langs[22] == "bb"


def test_pipeline_over_a_folder(spark, sf_small, sf_odd):
    assert corpus_pipeline.run(spark, sf_odd).where("n_tokens > 0").count() > 0
    assert document_copies(spark, sf_small).count() > 0


def test_stored_tables_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    found = stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "sizes")
    assert [r.n for r in found.collect()] == [1000] * 5
    assert spark.conf.get(setting) == before
