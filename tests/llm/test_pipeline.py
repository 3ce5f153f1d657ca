"""All stages of the corpus pipeline, one after the other."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm.line_dedup import line_runs

from .conftest import documents


def test_all_stages_on_odd_documents(spark, odd_documents, tmp_path):
    """Odd rows beside ordinary ones, of which two are near copies and two share a line."""
    fine = [" ".join(f"doc{k}word{i}" for i in range(400)) for k in range(20)]
    shared = " ".join(f"shared{i}" for i in range(30))
    texts = fine + [fine[3].replace("doc3word7 ", "x "), fine[5], f"{shared}\n{' '.join(fine[6].split()[::-1])}", f"{shared}\n{' '.join(fine[7].split()[::-1])}"]
    more = documents(spark, texts, ["fine"] * len(texts)).selectExpr("doc_id + 100 as doc_id", *odd_documents.columns[1:])
    odd_documents.union(more).write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert {*range(100, 120), 122, 123} <= kept and not kept & {0, 1, 2, 3, 7, 8, 9, 10, 120, 121}
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_documents(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    long = spark.range(40, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("word "), 200_000).alias("text"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    corpus_pipeline.quality_rules(spark, long, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r["size"] for r in long.select("text").mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 40_000_000 and max(found) < 10_000_000


def test_runs_of_a_line_repeated_in_a_later_batch():
    batch = pd.DataFrame({"text": [" ".join(f"w{i}" for i in range(60))]})
    once, twice = (pd.concat(line_runs(iter([batch] * n))) for n in (1, 2))
    assert len(once) and once.equals(twice)
