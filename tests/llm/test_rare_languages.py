"""Languages with few labelled texts."""

from ledgerline.llm.language import fit_language_models


def test_a_rare_language_is_learned_next_to_a_common_one(spark):
    rows = [("en", f"the house number {n} is old") for n in range(5000)] + [("fi", f"vanha talo {n}") for n in range(5)]
    assert fit_language_models(spark.createDataFrame(rows, "lang string, text string"), max_documents=100).names == ["en", "fi"]
