"""The stages one after another, each judged on its input."""

from __future__ import annotations

import corpus_pipeline
from skypulse.llm import near_dups
from skypulse.llm.storage import stored
from skypulse.session import read_table


def test_stages(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf_small), name)
        if name != "packing":
            assert docs.columns == columns
            sizes.append(docs.count())
        if name == "near_duplicates":
            groups = near_dups.group_near_dups(docs)
            assert groups.where("doc_id <> component_id").count() == 0
        if name == "personal_data":
            assert docs.where("text like '%@mail%.example.com%'").count() == 0 and docs.where("text like '%[EMAIL]%'").count() > 0
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.6 * sizes[0]
    assert docs.select("doc_id").distinct().count() == sizes[4]
