from tributary.llm import language_id


def test_a_rare_language_keeps_its_words_next_to_a_dominant_one(spark):
    rows = [(i, f"common words number {chr(97 + i % 26)}{chr(97 + i // 26)}", "en") for i in range(500)] + [(500 + i, "harvinainen kieli", "fi") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, max_rows=100)
    assert model.languages == ["en", "fi"] and (model.score(["harvinainen", "kieli", "common"]).argmax(axis=1) == [1, 1, 0]).all()
    asked = spark.createDataFrame([(1, "kieli"), (2, "harvinaiset"), (3, "numbers")], "doc_id long, text string")
    assert {r.key: r.lang_pred for r in language_id.identify_languages(asked, model).collect()} == {1: "fi", 2: "fi", 3: "en"}


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "ein wort ein wort", "de")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ 12_3"), (3, "½wort"), (4, None)], "doc_id long, text string")
    found = language_id.identify_languages(asked, language_id.train_language_model(docs))
    assert {r.key: r.lang_pred for r in found.collect()} == {1: "und", 2: "und", 3: "de", 4: "und"}
