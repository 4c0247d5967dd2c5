import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents


def prose(seed, n=80):
    return "\n".join(" ".join(f"w{seed}x{i}y{j}" for j in range(10)) for i in range(n // 10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(f"q{i}" for i in range(30)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = ODD_TEXTS + [prose(1), prose(1) + " more", prose(2), prose(3) + "\nshared closing line", prose(4) + "\nShared closing line",
                         prose(5) + " " + " ".join(f"q{i}" for i in range(30)), "short one"]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    return path, texts


def test_each_stage_does_its_part(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path).cache()
        assert after.columns == docs.columns
        left.append({r["doc_id"]: r["text"] for r in after.collect()})
        docs = after
    quality, lines, near, clean = left
    n = len(ODD_TEXTS)
    assert set(quality) == {n - 1, *range(n, n + 6)}
    assert lines[n + 3].endswith("shared closing line") and lines[n + 4] == prose(4)
    assert len({n, n + 1} & set(near)) >= 1 and {n + 2, n + 3, n + 4, n + 5} <= set(near)
    assert set(near) - set(clean) == {n + 5}
    encoded = corpus_pipeline.run(spark, path)
    assert {r["doc_id"] for r in encoded.collect()} == set(clean)
    assert encoded.where("n_tokens = 0 or not decodes_to_text").count() == 0


def test_empty_and_repeated_rows(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    empty, twice = docs.where("doc_id < 0"), docs.where(F.col("text") == prose(2))
    twice = twice.unionByName(twice).withColumn("doc_id", F.lit(None).cast("long"))
    sizes = []
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).count() == 0
        sizes.append(stage(spark, twice, path).count())
    assert sizes == [2, 2, 1, 2, 2]
