import pytest
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.llm.byte_pairs import BytePairVocabulary
from tallyhouse.llm.documents import DOC_KEY, pack_rows, unpack_rows
from tallyhouse.llm.sentence_pieces import SentencePieceVocabulary, encode_and_verify
from tallyhouse.llm.token_counts import count_line_tokens
from tallyhouse.llm.toxicity import FtrlTrainer, score_toxicity
from tests.comparison import assert_rows, get_final_plan
from tests.llm import corpus


def test_doc_key_distinguishes_texts_and_sorts_null_ids_last(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (2, "b"), (-1, None)]
    packed_df = pack_rows(corpus.table(spark, rows, "doc_id int, text string"))
    assert [
        row.doc_id
        for row in packed_df.distinct().orderBy(*DOC_KEY).select("row.*").collect()
    ] == [-1, 2, 2, None]


def test_unpack_rows_replaces_existing_column_case_insensitively(spark):
    docs = corpus.table(
        spark, [(1, "old", "a")], "doc_id long, KEPT string, text string"
    )
    result = unpack_rows(pack_rows(docs), {"removed": lit(0), "kept": lit("new")})
    assert result.columns == ["doc_id", "kept", "text", "removed"]
    assert_rows(result, [(1, "new", "a", 0)])


@pytest.mark.parametrize("result", ["n_tokens", "token_ids", "score"])
def test_row_wise_operators_overwrite_output_column_run_udf_once_and_accept_invalid_utf8(
    spark, result
):
    empty_labels = corpus.table(spark, [], "doc_id long, toxic int")
    operators = {
        "n_tokens": lambda docs: count_line_tokens(docs, BytePairVocabulary(spark)),
        "token_ids": lambda docs: encode_and_verify(
            docs, SentencePieceVocabulary(spark)
        ),
        "score": lambda docs: score_toxicity(
            docs, FtrlTrainer().train(docs, empty_labels)
        ),
    }
    # The text is deliberately malformed: its last byte is invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('6F6B20FF')) AS text", f"'old' AS {result}"
    )
    output_df = operators[result](docs).where(isnotnull(result))
    plan = get_final_plan(output_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert output_df.columns.count(result) == 1 and output_df.first()[result] != "old"
