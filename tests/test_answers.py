from shelfwise.plans import refresh, retrieval


class Verbose:
    name = "verbose"

    def generate(self, prompts, max_tokens):
        return ["word " * 1000 for _ in prompts]


def test_incremental_refresh_equals_rebuild(spark, sf001):
    inc = refresh.incremental_product_final(spark, sf001)
    full = retrieval.stored_product_final(spark, sf001).select(*inc.columns)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_spf_filter_runs_before_ranking(spark, sf001):
    out = retrieval.spf_filtered_search(spark, sf001).collect()
    assert all(r.spf > 50 for r in out)
    items = retrieval.stored_items(spark, sf001).withColumn(
        "spf", retrieval.spf_value("Product_Title", "Product_Description")
    )
    assert len(out) == min(5, items.where("spf > 50").count())


def test_search_per_distinct_text_equals_search_per_question(spark, sf001):
    items = retrieval.stored_items(spark, sf001)
    questions = retrieval.questions_to_answer(retrieval.read_questions(spark, sf001))
    by_text = retrieval.hit_rows(retrieval.knn_by_text(questions, items, 3)).select("question_id", "rank", "Uniq_Id")
    per_question = retrieval.knn_products(retrieval.embedded_questions(questions), items, 3).select(
        "question_id", "rank", "Uniq_Id"
    )
    assert by_text.exceptAll(per_question).count() == 0
    assert per_question.exceptAll(by_text).count() == 0
