"""The corpus pipeline over made-up rows, odd ones included."""

import corpus_pipeline
from snaplake.sources.tables import table_path

from .rows import SCHEMA, documents, prose


def test_stages_take_effect(spark, scratch):
    passage = prose(77, 40)
    extra = [
        (500 + i, f"{prose(300 + i, 50)}. {'What a blorp ' * (i % 4 == 0)}{prose(900 + i, 20)}.", "en", "s1", 9, *[None] * 6)
        for i in range(200)
    ]
    extra += [(800, f"{prose(5, 40)} {passage}", "en", "s1", None, *[None] * 6)]
    tables = {
        "documents": spark.createDataFrame(documents() + extra, SCHEMA),
        "labels": spark.createDataFrame([(500 + i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(scratch, name))
    docs, kept = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        kept.append(docs.toPandas())
    toxic, exact, near, clean, mixed = kept
    assert all(list(k.columns) == tables["documents"].columns for k in kept[:4])
    assert len(toxic) == len(documents()) + 151 and not toxic["text"].str.contains("blorp", na=False).any()
    assert exact["text"].fillna("").is_unique and set(exact["text"].fillna("")) == set(toxic["text"].fillna(""))
    assert 0 < len(exact) - len(near) < 40 and set(near["doc_id"].dropna()) <= set(exact["doc_id"].dropna())
    assert set(near["doc_id"].dropna()) - set(clean["doc_id"].dropna()) == {800}
    assert mixed.groupby("doc_id").size().max() == 2 and set(mixed["epoch"]) == {1, 2}
    assert corpus_pipeline.run(spark, scratch).count() == len(mixed)
