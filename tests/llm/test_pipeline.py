import corpus_pipeline as pipeline
import numpy as np
from corpora import documents, texts
from test_packing import plain


def test_every_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    docs = documents(spark, texts(n=120))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
        docs = found
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    encode = plain("word_bpe_49k.json")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in packed) == sum(len(encode(r.text)) + 1 for r in docs.collect())


def test_an_empty_table_passes_through(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
