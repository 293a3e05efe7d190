import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import ODD_TEXTS, documents, prose


def test_stages_take_effect_in_turn(spark, tmp_path):
    leak = prose(900, 30)
    texts = [*(prose(i, 40 + i) for i in range(150)), f"{prose(901, 50)} {leak}", *ODD_TEXTS]
    docs = documents(spark, [*texts, texts[3], texts[4]])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {i for r in packed.select(F.explode("doc_ids").alias("i")).distinct().collect() for i in r}
    assert 150 not in ids and not ids & {161, 162}
    assert len(ids & set(range(150))) > 60
    assert all(np.frombuffer(r["token_ids"], "<u2").size == 2048 for r in packed.collect())


def test_stages_keep_the_columns(spark, tmp_path):
    docs = documents(spark, [prose(i, 60) for i in range(30)]).withColumn("size", F.lit("own"))
    items = spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, str(tmp_path))
            assert out.dtypes == docs.dtypes, name
            assert not out.where("size != 'own'").count()
