"""Physical plan checks: the strategies the jobs rely on are the ones Spark runs."""

from pyspark.sql import DataFrame

from learnlytics.plans import member, quiz, sales


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan(df)


def test_bucketed_join_reads_buckets_without_exchange(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    cart_table, pay_table = sales.store_bucketed_sales(spark, base)
    wide = sales.build_sales_wide_bucketed(spark, cart_table, pay_table, sales.dwd_sale_course(spark, base))
    text = plan(wide)
    assert "SortMergeJoin" in text
    assert text.count("Bucketed: true") == 2
    smj = text[text.index("SortMergeJoin"):]
    assert "Exchange hashpartitioning(orderid" not in smj


def test_broadcast_build_ships_catalogue(spark, data_dir):
    text = plan(sales.salecourse_broadcast(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin [courseid" in text


def test_salted_build_spreads_the_course_key(spark, data_dir):
    text = plan(sales.salecourse_salted(spark, f"{data_dir}/sf0.01"))
    assert "_salt" in text and "SortMergeJoin" in text


def test_answer_fact_is_not_shuffled_for_dimensions(spark, data_dir):
    text = final_plan(quiz.dws_user_paper_detail(spark, f"{data_dir}/sf0.01"))
    scan = text[text.index("paper_answers"):] if "paper_answers" in text else ""
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning(userid" not in text and scan


def test_day_filter_reaches_the_scan(spark, data_dir):
    df = quiz.dwd_qz_member_paper_question(spark, f"{data_dir}/sf0.01").where("dt = '20240319'")
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,20240319)]" in plan(df)


def test_batch_plans_have_no_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for df in [member.dws_member(spark, base), quiz.ads_top3_userdetail(spark, base), sales.dws_salecourse_detail(spark, base)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_member_reports_rank_with_group_limit(spark, data_dir):
    text = plan(member.ads_register_top3memberpay(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in text


def test_merge_strategy_equals_plain(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    inputs = sales._sales_inputs(spark, base)
    plain = sales.build_sales_wide(*inputs)
    merged = sales.build_sales_wide(*inputs, strategy="merge")
    assert "SortMergeJoin [courseid" in plan(merged)
    assert plain.exceptAll(merged).count() == 0 and merged.exceptAll(plain).count() == 0


def test_partition_scan_prunes_day_and_tenant(spark, data_dir):
    import tempfile

    from learnlytics.sinks.writers import write_partitions
    from learnlytics.sources.tables import scan_partition

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/answers"
    write_partitions(quiz.dwd_qz_member_paper_question(spark, f"{data_dir}/sf0.01"), out)
    df = scan_partition(spark, out, day="20240319", tenant="webB", columns=["userid", "score"])
    text = plan(df)
    assert "PartitionFilters: [isnotnull(dt" in text and "ReadSchema: struct<userid:bigint,score:decimal(4,1)>" in text
    assert df.count() == quiz.dwd_qz_member_paper_question(spark, f"{data_dir}/sf0.01").where("dt = '20240319' and dn = 'webB'").count()
