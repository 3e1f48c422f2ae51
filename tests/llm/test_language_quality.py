"""Language and quality predictions on made-up texts, and on held-out documents of the sample tables."""

import random

import numpy as np

from rightsflow.llm.language import language_report, learn_dictionaries, with_language
from rightsflow.llm.quality import FACTORS, FactorisationMachine, featurise, keep_good_quality, quality_report
from rightsflow.sources.tables import Tables

# Invented syllables for two made-up languages.
SYLLABLES = {"xa": "lo mi ra tu ven sol".split(), "xb": "krz obt ungh ick wesch pfl".split()}


def text_in(lang, n=60):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4))) for _ in range(n))


def test_language_by_compression(spark):
    random.seed(3)
    rows = [(i, text_in(lang), lang) for i, lang in enumerate(["xa", "xb"] * 40)] + [(90, None, "xa"), (91, "text", None)]
    dictionaries = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_texts=20)
    assert list(dictionaries) == ["xa", "xb"]
    new = [(i, text_in(lang), lang) for i, lang in enumerate(["xa", "xb"] * 20)] + [(70, None, "und"), (71, "", "und"), (72, "12 !?", "und"), (73, text_in("xb", 50_000), "xb")]
    df = spark.createDataFrame(new, "doc_id long, text string, language_ string")
    found = with_language(df, dictionaries).collect()
    assert all(r.language.lang == r.language_ and 0 <= r.language.score <= 1 for r in found)
    assert {r.language.lang for r in with_language(df, {}).collect()} == {"und"}


def test_linear_time_score_equals_sum_over_pairs():
    random_ = np.random.default_rng(1)
    texts, metadata = ["One two two three!", "", None, "x " * 300], [(18.0,), (None,), (float("nan"),), (600.0,)]
    (index, value, starts), = featurise(texts, metadata)
    n = index.max() + 1
    model = FactorisationMachine(0.3, random_.normal(size=n), random_.normal(size=(n, FACTORS)))
    for at, (a, b) in enumerate(zip(starts, [*starts[1:], len(index)], strict=True)):
        i, x = index[a:b], value[a:b]
        pairs = sum(model.factors[i[p]] @ model.factors[i[q]] * x[p] * x[q] for p in range(len(i)) for q in range(p))
        assert np.isclose(model.logits(index, value, starts)[0][at], 0.3 + model.weights[i] @ x + pairs, rtol=1e-4)


def test_junk_goes_and_prose_stays(spark):
    random.seed(4)
    junk = lambda: " ".join(w.upper() + "!!" for w in text_in("xa").split())
    rows = [(i, text_in("xa") if i % 3 else junk(), None, 400) for i in range(150)] + [(900, None, None, None), (901, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(91, None), (None, 1), (5, 1)], "doc_id long, quality int")
    kept = keep_good_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {900, 901} == {i for i in range(150) if i % 3}
    assert keep_good_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_held_out_accuracy(spark, sf_dir):
    langs = {r.doc_id: r.lang for r in Tables(spark, sf_dir).documents.select("doc_id", "lang").collect()}
    rows = [r for r in language_report(spark, sf_dir).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) > 0.95 * len(rows)
    labels = {r.doc_id: r.quality for r in Tables(spark, sf_dir).labels.collect()}
    rows = [r for r in quality_report(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.9 * len(rows)
