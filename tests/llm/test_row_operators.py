"""Operators that treat each text on its own, against plain Python on small rows."""

import os
import re

import pytest

from keelson.llm import language, pieces, pseudonyms
from tests.llm.conftest import prose
from keelson.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_pieces_equal_the_library_and_decode_exactly(spark, odd_docs, no_docs):
    import sentencepiece

    table = pieces.load_pieces()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoded = pieces.encode_documents(odd_docs, table).cache()
    assert encoded.where("not exact").count() == 0 and encoded.count() == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect() if r.doc_id is not None}
    for r in encoded.where("doc_id is not null").collect():
        if "▁" not in texts[r.doc_id]:  # the library reads this mark as a space
            assert r.pieces == library.encode(texts[r.doc_id])
    for r in pieces.decode_documents(encoded, table).where("doc_id is not null").collect():
        assert r.text == texts[r.doc_id]
    assert pieces.encode_documents(no_docs, table).count() == 0


def test_language_of_held_out_documents(spark, sample_dir, odd_docs, no_docs):
    truth = read_table(spark, sample_dir, "documents", ["doc_id", "lang"])
    found = language.document_language(spark, sample_dir).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0
    model = language.fit(odd_docs)
    rows = {r.doc_id: r for r in language.predict(odd_docs, model).collect()}
    assert [rows[i].lang_pred for i in (3, 4, 5)] == ["und"] * 3 and rows[0].lang_pred == "en"
    assert language.predict(no_docs, model).count() == 0
    assert {r.lang_pred for r in language.predict(odd_docs, language.fit(no_docs)).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    moves = language.suffix_automaton([1, 2, 1, 2, 3], 5)

    def inside(symbols):
        state = 0
        for s in symbols:
            state = moves[state, s]
            if state < 0:
                return False
        return True

    assert inside([2, 1, 2, 3]) and inside([1, 2, 3]) and not inside([1, 3]) and not inside([3, 1])



# All personal data below is made up for the test.
PERSONAL = ("card 4111 1111 1111 1111, again 4111111111111111, phone +1 (499) 555-6503, host 10.0.0.7, number 078-05-1120, "
            "born 1999-12-31, mail joe.bloggs7@mail.example.org, token = \"2a3d0b907ff24be64439e3e49cf46b2d7c90f360\"")


def test_pseudonyms_keep_format_link_and_turn_back(spark, odd_docs):
    rewrite, back = pseudonyms.replacer(b"key"), pseudonyms.replacer(b"key", back=True)
    made, count = rewrite(PERSONAL)
    assert count == 8 and back(made)[0] == PERSONAL
    assert re.sub(r"[a-f0-9]{40}|[a-z.]+\d@|\d+", "", made) == re.sub(r"[a-f0-9]{40}|[a-z.]+\d@|\d+", "", PERSONAL)
    first, second = re.search(r"card ([\d ]+), again (\d+)", made).groups()
    assert first.replace(" ", "") == second and pseudonyms.check_digit(second[:-1]) == second[-1]
    wrong = "8007782375593432 and 2026-02-30 and 300.1.1.1"
    assert rewrite(wrong) == (wrong, 0)
    assert rewrite(PERSONAL.upper())[1] == 8
    out = pseudonyms.pseudonymise(odd_docs, b"key")
    assert out.columns == [*odd_docs.columns, "n_replaced"] and out.where("n_replaced > 0").count() == 0


@pytest.mark.parametrize("value", ["12/31/1999", "31/12/1999", "01/02/2003", "02.28.1899", "555-123-4567", "555.123.4567",
                                   "(555) 123-4567", "078 05 1120", "078-05-1120"])
def test_values_in_other_formats_turn_back(value):
    rewrite, back = pseudonyms.replacer(b"key"), pseudonyms.replacer(b"key", back=True)
    for text in (value, f"call {value}, or {value}.", f"+1 (499) 555-6503 {value}"):  # made-up values
        made, count = rewrite(text)
        assert count and value not in made and back(made)[0] == text
        assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", text)


def test_numbers_that_are_no_personal_data_stay():
    text = "about 100 200 3000 rows, 1 078 05 1120 2, version 1.555.123.4567, 13/13/1999, 555-123-45678, 1555-123-4567"
    assert pseudonyms.replacer(b"key")(text) == (text, 0)


def test_without_a_key_pseudonyms_differ_from_run_to_run(spark, tmp_path):
    spark.createDataFrame([(1, PERSONAL), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second, known = (pseudonyms.document_pseudonyms(spark, str(tmp_path), key).where("doc_id = 1").first().text
                            for key in (None, None, b"key"))
    assert len({first, second, known, PERSONAL}) == 4 and known == pseudonyms.replacer(b"key")(PERSONAL)[0]
    assert pseudonyms.pseudonymise(spark.createDataFrame([], "doc_id long, text string"), b"key").count() == 0


@pytest.mark.parametrize("turn", [str.upper, str.lower, str.title])
def test_secrets_keep_their_case(turn):
    rewrite, back = pseudonyms.replacer(b"key"), pseudonyms.replacer(b"key", back=True)
    for number in range(200):  # made-up secrets, some almost without digits
        secret = turn(f"{number:03d}abcdefabcdefabcdefabcdef"[number % 3:])
        made, count = rewrite(f"TOKEN = {secret}")
        assert count == 1 and secret not in made and back(made) == (f"TOKEN = {secret}", 1)
        assert turn is str.title or turn(made[8:]) == made[8:]


@pytest.mark.parametrize("value", ["192.168.10.20", "10.20.30.5", "1999-12-31", "078-05-1120", "4111 1111 1111 1111"])
@pytest.mark.parametrize("phone", ["+1 (499) 555-6503", "+49 30 5678 1234"])
def test_phone_numbers_end_before_the_next_value(phone, value):
    """Made-up values, each rewritten as it is when it stands alone."""
    rewrite = pseudonyms.replacer(b"key")
    assert rewrite(f"{phone} {value}") == (f"{rewrite(phone)[0]} {rewrite(value)[0]}", 2)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1009])
def test_permutation_is_one_to_one(size):
    made = [pseudonyms.permute(v, size, b"k", "t") for v in range(size)]
    assert sorted(made) == list(range(size))
    assert [pseudonyms.permute(v, size, b"k", "t", back=True) for v in made] == list(range(size))
