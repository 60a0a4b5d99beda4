from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_jaccard import brute_force
from tests.support import collect_rows
from threadlens.llm import queries
from threadlens.llm.tasks import stored

SCORED_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PACKED_SCHEMA = "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:b"
LEADING_COLUMNS = {
    queries.document_toxicity: SCORED_SCHEMA,
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.dialogue_perspectives: "conv_id:bigint,perspective:string,part:bigint",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.document_quality: SCORED_SCHEMA,
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.document_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.packed_pieces: PACKED_SCHEMA,
    queries.removed_repeats: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_",
    corpus_pipeline.run: PACKED_SCHEMA,
}


@pytest.fixture(scope="module")
def empty_corpus(spark, usual_site, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "conversations", "embeddings", "pages"):
        df = queries.read_corpus_table(spark, usual_site, table)
        df.limit(0).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_tables_return_no_rows_with_expected_schema(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
    assert result_df.collect() == []


def test_each_stage_processes_output_of_previous_stage(spark, usual_site):
    docs_df = queries.read_corpus_table(spark, usual_site, "documents")
    quality_labels = dict(
        collect_rows(
            queries.read_corpus_table(spark, usual_site, "labels").drop("toxic")
        )
    )
    high_quality_df = docs_df.filter(
        col("doc_id").isin([n for n, label in quality_labels.items() if label])
    )
    long_english_df = high_quality_df.filter("lang = 'en' AND n_chars > 3000").sort(
        "doc_id"
    )
    clean_texts = [row.text for row in long_english_df.take(3)]
    edge_cases = [(5000, None, None, None, None), (5001, "", "en", "src0", 0)]
    edge_cases += [(5002, clean_texts[0][:900], None, None, None)] * 2
    edge_cases += [(None, clean_texts[1][:900], "en", "src0", 1)]
    edge_cases += [(5003, clean_texts[2] + " And so on.", "en", "src1", 1)]
    english_rows = high_quality_df.filter("lang = 'en'").sort("doc_id").collect()
    long_text = "\n".join({row.text[:40]: row.text for row in english_rows}.values())
    edge_cases += [(5004, long_text, None, "src1", 1)]
    docs_df = with_clashing_columns(
        docs_df.union(spark.createDataFrame(edge_cases, docs_df.schema))
    )

    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, usual_site), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_rows[name] = result_df, collect_rows(
            result_df.select("doc_id", "text")
        )
    id_counts = {
        name: Counter(doc_id for doc_id, _ in rows) for name, rows in stage_rows.items()
    }

    is_correct = [
        (doc_id in id_counts["quality"]) == label
        for doc_id, label in quality_labels.items()
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert [id_counts["language"][n] for n in (5000, 5001, 5002, 5003, None)] == [
        0,
        0,
        2,
        1,
        1,
    ]
    assert (
        len(long_text) > 100_000 and (5004, long_text) in stage_rows["near_duplicates"]
    )
    assert id_counts["language"] <= id_counts["quality"]
    assert id_counts["language"].total() > 0.99 * id_counts["quality"].total()
    components = brute_force(
        row for row in stage_rows["language"] if row[0] is not None
    )
    assert id_counts["near_duplicates"] == Counter(
        {None, *(component for *_, component in components)}
    )
    assert id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
    assert set(id_counts["mixing"].values()) == {1, 2, 3}
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, usual_site)
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == id_counts["mixing"]
    )


def test_drops_texts_with_no_detected_language(spark, usual_site):
    rows = [(1, "the cat sat", "en"), (3, "the dog sat", None), (4, "1234 !", "en")]
    rows += [(5, None, "en")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, usual_site)
    assert sorted(collect_rows(filtered_df)) == rows[:2]


def test_filters_without_training_data_keep_all_rows_and_log_it(
    spark, usual_site, caplog
):
    rows = [(-1, "the cat sat", None), (-2, "1234 !", None), (-3, None, "en")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert collect_rows(stage(spark, docs_df, usual_site)) == rows
    assert sum("not filtered" in message for message in caplog.messages) == 2
