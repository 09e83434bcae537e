"""The stages from raw documents to mixed ones on small invented tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, n_lines string, n_removed string, text_hash string"
OWN = ("s", "p", "l", "r", "h")


@pytest.fixture(scope="module")
def docs(spark):
    words = "we walked along the river until the old mill came in sight and then turned back home again".split()
    rows = [(i, " ".join(words[i % 7:] + words[:i % 7]) + f".\nnumber {i} of this made up set", "en", f"s{i % 12}", 0, *OWN) for i in range(36)]
    rows += [(100, None, "en", "s1", None, *OWN), (101, "", None, None, 0, *OWN), (102, "12 !?", "en", "s2", 5, *OWN), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stages_keep_columns_they_do_not_know(spark, docs):
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        rows = kept.collect()
        assert kept.columns == docs.columns and rows, name
        assert {tuple(r)[5:] for r in rows} == {OWN}, name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_languages_and_copies(spark, docs):
    known = {r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()}
    assert known == set(range(36))
    single = [r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert single.count(3) <= 1 and {100, 101, 102} <= set(single) and len(single) == len(set(single))
