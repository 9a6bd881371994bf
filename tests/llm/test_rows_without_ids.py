"""Filters judge rows without an id, and rows that share one, each by its own text."""

from __future__ import annotations

import pytest

from actibin.llm import decontamination, language_id, toxicity

PLAIN, FOUL = "a kind word for all of us here today", "you vile grotlob, grotlob off"  # made up


def test_toxic_rows_go_alone(spark):
    known = spark.createDataFrame([(k, FOUL if k % 3 == 0 else PLAIN) for k in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(None, FOUL), (None, PLAIN), (7, FOUL), (7, PLAIN), (8, None)], "doc_id long, text string")
    kept = toxicity.drop_toxic(docs, known, labels).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, PLAIN), (7, PLAIN), (8, None)]))


def test_contaminated_rows_go_alone(spark):
    passage = " ".join(f"w{k}" for k in range(12))
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    docs = spark.createDataFrame([(None, passage), (None, PLAIN), (7, "so " + passage), (7, PLAIN)], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, PLAIN), (7, PLAIN)]))


@pytest.mark.parametrize("text", ["½", "² ①", "Ⅷ"])
def test_number_signs_are_no_letters(spark, text):
    docs = spark.createDataFrame([(k, f"{w} und so {k}", w) for k in range(40) for w in ("de", "en")] + [(99, text, "de")],
                                 "doc_id long, text string, lang string")
    assert language_id.identify_languages(docs).where("doc_id = 99").first().lang_pred == "und"
