import random

from ledgerflow.llm.language import document_languages, fit_classifier, identify_language

SYLLABLES = {"aa": "ba ke lo mi nu".split(), "bb": "str pfl ung ach ei".split(), "cc": "que oui aux ère ñas".split()}


def text(lang, seed, n=40):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_made_up_languages_are_told_apart(table, odd_rows):
    labelled = [(k, text(lang, k), lang) for k in range(60) for lang in SYLLABLES]
    model = fit_classifier(table(labelled, "doc_id long, text string, lang string"))
    new = [(k, text(lang, 1000 + k, 1 + k), lang) for k in range(20) for lang in SYLLABLES]
    rows = identify_language(table(new, "doc_id long, text string, wanted string"), model).collect()
    assert sum(row.lang_pred == row.wanted for row in rows) >= 0.95 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)
    odd = identify_language(table([*odd_rows, (99, "12 34 !?")]), model).collect()
    assert len(odd) == len(odd_rows) + 1
    assert {row.doc_id for row in odd if row.lang_pred == "und"} == {6, 7, 8, 99}


def test_without_labels_all_is_undetermined(table):
    unlabelled = table([(1, "text", None)], "doc_id long, text string, lang string")
    model = fit_classifier(unlabelled)
    assert model is None
    assert [row.lang_pred for row in identify_language(unlabelled, model).collect()] == ["und"]


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100 and sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
