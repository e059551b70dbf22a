import pytest
from pyspark.sql import functions as F

from riskloom.llm.corpus import select_keyed_texts, without
from riskloom.storage.workspace import materialize_as_parquet

# Enough texts to expect about 18 collisions with any 32-bit hash.
NUM_TEXTS = 400_000


@pytest.mark.parametrize("shared_id", [None, 7])
def test_removes_only_flagged_texts_when_documents_share_an_id(spark, shared_id):
    docs = spark.range(NUM_TEXTS).select(
        F.lit(shared_id).cast("long").alias("doc_id"),
        F.md5(F.col("id").cast("string")).alias("text"),
        (F.col("id") < NUM_TEXTS // 2).alias("unwanted"),
    )
    filtered_docs = without(
        docs,
        materialize_as_parquet(select_keyed_texts(docs.filter("unwanted")), "unwanted"),
    )
    assert dict(filtered_docs.groupBy("unwanted").count().collect()) == {
        False: NUM_TEXTS // 2
    }
