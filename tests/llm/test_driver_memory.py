"""What classifiers learn reaches the driver in columns, not as a Python object per n-gram."""

from __future__ import annotations

import pytest

from actibin.llm import language_id, toxicity


@pytest.mark.parametrize("learn", ["toxicity", "language"])
def test_ngram_counts_are_not_collected_as_rows(spark, monkeypatch, learn):
    # Made-up texts.
    rows = [(k, f"word {k} and {k * k} more", k % 2) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sizes, collect = [0], type(docs).collect

    def counted(self):
        found = collect(self)
        sizes.append(len(found))
        return found

    monkeypatch.setattr(type(docs), "collect", counted)
    if learn == "toxicity":
        toxicity.train(docs)
    else:
        language_id.train(docs.selectExpr("doc_id", "text", "if(label = 1, 'en', 'fr') AS lang"))
    assert max(sizes) <= 10
